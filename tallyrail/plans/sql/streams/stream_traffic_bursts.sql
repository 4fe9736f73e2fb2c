WITH gaps AS (
    SELECT status, make_timestamp(epoch_us(payment_ts)) AS time,
        time - lag(time) OVER (ORDER BY time) AS gap
    FROM payments
),
numbered AS (
    SELECT *, count(*) FILTER (gap >= INTERVAL 30 SECOND) OVER (ORDER BY time) AS session
    FROM gaps
)
SELECT min(time) AS session_start, max(time) + INTERVAL 30 SECOND AS session_end,
    count(*) AS payment_count, count(*) FILTER (status = 'FAILED') AS failed_count
FROM numbered
GROUP BY session

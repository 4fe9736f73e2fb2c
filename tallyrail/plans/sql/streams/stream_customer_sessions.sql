WITH gaps AS (
    SELECT customer_id, status, make_timestamp(epoch_us(payment_ts)) AS time,
        time - lag(time) OVER (PARTITION BY customer_id ORDER BY time) AS gap
    FROM payments
),
numbered AS (
    SELECT *,
        count(*) FILTER (gap >= INTERVAL 30 MINUTE) OVER (PARTITION BY customer_id ORDER BY time)
            AS session
    FROM gaps
)
SELECT customer_id, min(time) AS session_start, max(time) + INTERVAL 30 MINUTE AS session_end,
    count(*) AS payment_count, count(*) FILTER (status = 'FAILED') AS failed_count
FROM numbered
GROUP BY customer_id, session

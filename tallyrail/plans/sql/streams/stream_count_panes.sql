WITH numbered AS (
    SELECT date_trunc('minute', make_timestamp(epoch_us(payment_ts))) AS window_start,
        (row_number() OVER (PARTITION BY window_start) - 1) // 10 AS pane_index
    FROM payments
)
SELECT window_start, pane_index, count(*) AS pane_count, count(*) = 10 AS is_early
FROM numbered
GROUP BY window_start, pane_index

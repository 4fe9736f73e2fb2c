WITH placed AS (
    SELECT layout, make_timestamp(ts_micros)::DATE AS write_date,
        (rank() OVER (PARTITION BY layout ORDER BY row_key) - 1) * 16
            // count(*) OVER (PARTITION BY layout) AS key_range
    FROM payment_cells
),
loads AS (SELECT layout, write_date, key_range, count(*) AS cells FROM placed GROUP BY ALL)
SELECT layout, write_date,
    sum(cells)::BIGINT AS cells_written,
    count(*) AS ranges_written,
    first(key_range ORDER BY cells DESC, key_range) AS busiest_range,
    100 * max(cells) / sum(cells) AS busiest_pct
FROM loads
GROUP BY layout, write_date

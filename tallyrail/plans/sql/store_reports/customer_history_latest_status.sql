WITH cells AS (
    SELECT *, string_split(row_key, '#') AS pieces,
        column_family = 'payment_header' AND qualifier = 'status' AS is_status
    FROM payment_cells
    WHERE layout = 'by_customer' AND len(pieces) = 3
)
SELECT row_key, pieces[1] AS customer_id, pieces[2] AS time_text, pieces[3] AS payment_type,
    row_number() OVER (PARTITION BY pieces[1] ORDER BY pieces[2], pieces[3]) AS history_position,
    arg_max(cell_value, ts_micros) FILTER (is_status) AS status,
    max(ts_micros) FILTER (is_status) AS status_micros,
    count(*) FILTER (is_status) AS status_versions
FROM cells
GROUP BY row_key, pieces

WITH wanted AS (
    SELECT DISTINCT request_id, unnest(transaction_ids) AS transaction_id
    FROM lookup_requests
    WHERE query_type = 'batch'
),
store_rows AS (
    SELECT row_key, count(*) AS cells,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'payment_header' AND qualifier = 'status') AS status,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'amount_info' AND qualifier = 'value') AS text,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'amount_info' AND qualifier = 'currency') AS currency
    FROM payment_cells
    WHERE layout = 'by_id'
    GROUP BY row_key
)
SELECT request_id, transaction_id, row_key IS NOT NULL AS found, coalesce(cells, 0) AS cell_count,
    status,
    CASE WHEN regexp_full_match(text, '-?[0-9]+([.][0-9]+)?') THEN text::DOUBLE END AS amount,
    currency
FROM wanted
LEFT JOIN store_rows ON row_key = transaction_id
WHERE transaction_id IS NOT NULL

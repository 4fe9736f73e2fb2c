WITH store_rows AS (
    SELECT row_key, string_split(row_key, '#') AS pieces,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'amount_info' AND qualifier = 'value') AS text,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'amount_info' AND qualifier = 'currency') AS currency,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'payment_header' AND qualifier = 'status') AS status
    FROM payment_cells
    WHERE layout = 'by_date' AND regexp_full_match(row_key, '2024-03-.*#WIRE#.*', 's')
    GROUP BY row_key
)
SELECT row_key, pieces[1] AS time_text, pieces[3] AS customer_id,
    CASE WHEN regexp_full_match(text, '-?[0-9]+([.][0-9]+)?') THEN text::DOUBLE END AS amount,
    currency, status
FROM store_rows

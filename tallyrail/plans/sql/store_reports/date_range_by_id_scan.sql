WITH store_rows AS (
    SELECT row_key, string_split(row_key, '#') AS pieces,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'party_info' AND qualifier = 'originator:party_id')
            AS customer_id,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'payment_header' AND qualifier = 'status') AS status,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'amount_info' AND qualifier = 'value') AS text
    FROM payment_cells
    WHERE layout = 'by_id_date'
    GROUP BY row_key
)
SELECT row_key, pieces[1] AS transaction_id, pieces[2] AS time_text, customer_id, status,
    CASE WHEN regexp_full_match(text, '-?[0-9]+([.][0-9]+)?') THEN text::DOUBLE END AS amount
FROM store_rows
WHERE len(pieces) = 2 AND left(time_text, 10) BETWEEN '2024-03-01' AND '2024-03-31'

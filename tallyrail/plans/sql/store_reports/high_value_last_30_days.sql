WITH store_rows AS (
    SELECT row_key,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'amount_info' AND qualifier = 'value') AS text,
        max(ts_micros) FILTER (column_family = 'amount_info' AND qualifier = 'value') AS written,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'amount_info' AND qualifier = 'currency') AS currency
    FROM payment_cells
    WHERE layout = 'by_customer'
    GROUP BY row_key
)
SELECT row_key, split_part(row_key, '#', 1) AS customer_id,
    CASE WHEN regexp_full_match(text, '-?[0-9]+([.][0-9]+)?') THEN text::DOUBLE END AS amount,
    currency, written AS ts_micros
FROM store_rows
WHERE amount >= 10000 AND written >= epoch_us(TIMESTAMP '2024-03-02')

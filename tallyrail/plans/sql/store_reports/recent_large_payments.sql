SELECT row_key, ts_micros,
    string_split(row_key, '#')[1] AS transaction_id,
    string_split(row_key, '#')[2] AS customer_id,
    CASE WHEN regexp_full_match(cell_value, '-?[0-9]+([.][0-9]+)?') THEN cell_value::DOUBLE END
        AS amount
FROM payment_cells
WHERE layout = 'by_transaction' AND column_family = 'amount_info' AND qualifier = 'value'
    AND ts_micros >= epoch_us(TIMESTAMP '2024-03-31 23:00:00') AND amount >= 50000

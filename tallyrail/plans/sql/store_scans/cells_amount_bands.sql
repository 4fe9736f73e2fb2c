SELECT layout, row_key, column_family, qualifier, cell_value, ts_micros,
    CASE WHEN regexp_full_match(cell_value, '-?[0-9]+([.][0-9]+)?') THEN cell_value::DOUBLE END
        AS amount,
    CASE WHEN amount >= 10000 THEN 'high_value' WHEN amount BETWEEN 0 AND 10 THEN 'micro' END
        AS band
FROM payment_cells
WHERE (column_family, qualifier) IN (('amount_info', 'value'), ('payment_info', 'amount'))
    AND band IS NOT NULL

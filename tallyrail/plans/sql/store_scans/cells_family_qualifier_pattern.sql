SELECT layout, row_key, column_family, qualifier, cell_value, ts_micros
FROM payment_cells
WHERE regexp_full_match(column_family, 'payment_.*|amount_info', 's')
    AND regexp_full_match(qualifier, 'status.*|amount.*|value|currency', 's')

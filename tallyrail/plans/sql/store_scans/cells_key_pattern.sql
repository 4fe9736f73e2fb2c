SELECT layout, row_key, column_family, qualifier, cell_value, ts_micros
FROM payment_cells
WHERE regexp_full_match(row_key, '.*#WIRE|.*#ACH', 's')

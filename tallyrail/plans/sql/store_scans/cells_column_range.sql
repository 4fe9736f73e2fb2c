SELECT layout, row_key, column_family, qualifier, cell_value, ts_micros
FROM payment_cells
WHERE column_family = 'payment_header' AND qualifier BETWEEN 'created_at' AND 'updated_at'

SELECT layout, row_key, column_family, qualifier, '' AS cell_value, ts_micros
FROM payment_cells
WHERE column_family IN ('party_info', 'accounts')

SELECT layout, row_key, column_family, qualifier, cell_value, ts_micros
FROM payment_cells
WHERE column_family IN ('amount_info', 'payment_info')
    AND qualifier IN ('value', 'amount')
    AND cell_value BETWEEN '500' AND '9999'

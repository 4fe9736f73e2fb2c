SELECT layout, row_key, column_family, qualifier, cell_value, ts_micros
FROM payment_cells
WHERE cell_value IN ('FAILED', 'PENDING_LONG', 'FRAUD_SUSPECT')

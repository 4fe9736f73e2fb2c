SELECT layout, row_key, column_family, qualifier, cell_value, ts_micros
FROM payment_cells
WHERE CASE layout
    WHEN 'by_date' THEN row_key >= '2024-02-20' AND row_key < '2024-04-01'
    WHEN 'by_id' THEN row_key >= 'f'
    WHEN 'by_customer' THEN row_key >= 'CU1001#2024-01-01' AND row_key < 'CU1001#2025-01-01'
    WHEN 'customer_type' THEN row_key > 'CU10000#ACH' AND row_key <= 'CU10020#ACH'
END

SELECT layout, row_key, column_family, qualifier, cell_value, ts_micros
FROM payment_cells
WHERE layout NOT IN ('by_customer', 'by_date', 'by_transaction', 'by_id', 'by_id_date')
    OR CASE column_family
        WHEN 'party_info' THEN ts_micros >= epoch_us(TIMESTAMP '2024-04-01' - INTERVAL 180 DAY)
        WHEN 'processing_info' THEN ts_micros >= epoch_us(TIMESTAMP '2024-04-01' - INTERVAL 90 DAY)
        WHEN 'metadata' THEN ts_micros >= epoch_us(TIMESTAMP '2024-04-01' - INTERVAL 30 DAY)
        ELSE true
    END

SELECT layout, row_key, column_family, qualifier, cell_value, ts_micros
FROM payment_cells
WHERE column_family IN ('amount_info', 'audit')
    OR (column_family, qualifier) IN (
        ('payment_header', 'status'),
        ('party_info', 'originator:party_id'),
        ('payment_info', 'amount')
    )

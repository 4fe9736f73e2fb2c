SELECT layout, row_key, column_family, qualifier, cell_value, ts_micros
FROM payment_cells
WINDOW store_row AS (PARTITION BY layout, row_key)
QUALIFY bool_or(cell_value = 'PREMIUM_CUSTOMER') OVER store_row
    OR qualifier IN ('value', 'amount', 'status', 'payment_type', 'type', 'created_at', 'timestamp')

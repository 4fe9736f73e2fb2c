SELECT layout, row_key, column_family, qualifier, cell_value, ts_micros
FROM payment_cells
WINDOW store_row AS (PARTITION BY layout, row_key)
QUALIFY CASE
    WHEN bool_or(cell_value = 'FAILED') OVER store_row
        THEN starts_with(qualifier, 'error') OR qualifier IN ('status_history', 'value', 'amount')
    ELSE qualifier IN ('status', 'value', 'amount', 'payment_type', 'type')
END

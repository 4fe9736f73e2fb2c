SELECT layout, row_key, column_family, qualifier, cell_value, ts_micros
FROM payment_cells
WINDOW store_row AS (PARTITION BY layout, row_key)
QUALIFY qualifier IN ('value', 'amount', 'status', 'payment_type', 'type')
    OR bool_or(
        (column_family, qualifier) IN (('amount_info', 'value'), ('payment_info', 'amount'))
        AND regexp_full_match(cell_value, '-?[0-9]+([.][0-9]+)?')
        AND try_cast(cell_value AS DOUBLE) >= 50000
    ) OVER store_row

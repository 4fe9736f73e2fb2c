SELECT layout, row_key, column_family, qualifier, cell_value, ts_micros
FROM payment_cells
WINDOW store_row AS (PARTITION BY layout, row_key)
QUALIFY bool_or(
    column_family = 'payment_header' AND qualifier = 'status' AND cell_value = 'FRAUD_SUSPECT'
) OVER store_row

SELECT layout, row_key, column_family, qualifier, cell_value, ts_micros,
    row_number() OVER (
        PARTITION BY layout, row_key ORDER BY column_family, qualifier, ts_micros DESC
    ) AS cell_position
FROM payment_cells
QUALIFY cell_position BETWEEN 2 AND 11

SELECT layout, row_key, column_family, qualifier, cell_value, ts_micros,
    row_number() OVER (
        PARTITION BY layout, row_key, column_family, qualifier ORDER BY ts_micros DESC
    )::INTEGER AS version_rank
FROM payment_cells
QUALIFY version_rank <= 3

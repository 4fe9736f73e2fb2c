WITH components AS (
    SELECT layout, row_key,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'payment_header' AND qualifier = 'payment_type') AS type,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'party_info' AND qualifier = 'originator:party_id') AS customer,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'payment_header' AND qualifier = 'created_at') AS created_at
    FROM payment_cells
    WHERE layout = 'by_id'
    GROUP BY layout, row_key
)
SELECT row_key AS source_row_key,
    type || '#' || customer || '#' || created_at AS new_row_key,
    column_family, qualifier, cell_value, ts_micros
FROM payment_cells
JOIN components USING (layout, row_key)
WHERE new_row_key IS NOT NULL

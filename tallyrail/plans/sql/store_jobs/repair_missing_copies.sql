WITH masters AS (
    SELECT row_key AS id,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'payment_header' AND qualifier = 'payment_type') AS type,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'party_info' AND qualifier = 'originator:party_id') AS customer,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'payment_header' AND qualifier = 'created_at') AS time
    FROM payment_cells
    WHERE layout = 'by_id'
    GROUP BY row_key
),
expected AS (
    SELECT id, unnest(map_entries(MAP {
        'by_customer': customer || '#' || time || '#' || type,
        'by_date': time || '#' || type || '#' || customer,
        'by_transaction': id || '#' || customer || '#' || time,
        'by_id_date': id || '#' || time
    }), recursive := true)
    FROM masters
)
SELECT key AS layout, value AS row_key, column_family, qualifier, cell_value, ts_micros,
    id AS source_row_key
FROM expected
JOIN payment_cells AS source ON source.layout = 'by_id' AND source.row_key = id
ANTI JOIN payment_cells AS stored ON stored.layout = key AND stored.row_key = value
    AND stored.column_family = source.column_family AND stored.qualifier = source.qualifier
    AND stored.ts_micros = source.ts_micros
    AND stored.cell_value IS NOT DISTINCT FROM source.cell_value
WHERE value IS NOT NULL

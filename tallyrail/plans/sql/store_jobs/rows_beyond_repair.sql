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
SELECT key AS layout, value AS row_key, count(*) AS payments, 'shared_key' AS problem
FROM expected
WHERE value IS NOT NULL
GROUP BY key, value
HAVING count(*) > 1
UNION
SELECT layout, row_key, 0, 'no_master'
FROM payment_cells
ANTI JOIN expected ON layout = key AND row_key = value
WHERE layout IN ('by_customer', 'by_date', 'by_transaction', 'by_id_date')

WITH requests AS (
    SELECT *
    FROM lookup_requests
    WHERE list_bool_and([
        regexp_full_match(time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND try_cast(time AS TIMESTAMP) IS NOT NULL
        FOR time IN [start_date, end_date]
    ])
),
store_rows AS (
    SELECT layout, row_key,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'party_info' AND qualifier = 'originator:party_id') AS party_id,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'payment_header' AND qualifier = 'payment_type') AS type,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'payment_header' AND qualifier = 'created_at') AS created_at,
        CASE
            WHEN layout = 'by_id' THEN created_at
            WHEN len(string_split(row_key, '#')) = 2 THEN split_part(row_key, '#', 2)
        END AS time
    FROM payment_cells
    WHERE layout IN ('by_id', 'by_id_date')
    GROUP BY layout, row_key
)
SELECT request_id, layout, row_key, column_family, qualifier, cell_value, ts_micros
FROM requests
JOIN store_rows ON layout = query_type AND party_id = customer_id
JOIN payment_cells USING (layout, row_key)
WHERE time BETWEEN start_date AND end_date
    AND (coalesce(len(transaction_types), 0) = 0 OR list_contains(transaction_types, type))

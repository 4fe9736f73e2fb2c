WITH requests AS (
    SELECT *
    FROM lookup_requests
    WHERE list_bool_and([
        regexp_full_match(time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND try_cast(time AS TIMESTAMP) IS NOT NULL
        FOR time IN [start_date, end_date]
    ])
),
cells AS (
    SELECT *, string_split(row_key, '#') AS pieces,
        if(layout = 'by_customer', pieces, [pieces[3], pieces[1], pieces[2]]) AS key
    FROM payment_cells
    WHERE layout IN ('by_customer', 'by_date') AND len(pieces) = 3
)
SELECT request_id, layout, row_key, column_family, qualifier, cell_value, ts_micros
FROM requests
JOIN cells ON layout = query_type AND key[1] = customer_id
WHERE key[2] BETWEEN start_date AND end_date
    AND (coalesce(len(transaction_types), 0) = 0 OR list_contains(transaction_types, key[3]))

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
    SELECT *, string_split(row_key, '#') AS pieces
    FROM payment_cells
    WHERE layout = 'by_transaction' AND len(pieces) = 3
        AND column_family = 'payment_header' AND qualifier = 'payment_type'
)
SELECT request_id, row_key, pieces[1] AS transaction_id, cell_value, ts_micros
FROM requests
JOIN cells ON layout = query_type AND pieces[2] = customer_id
WHERE pieces[3] BETWEEN start_date AND end_date
    AND (coalesce(len(transaction_types), 0) = 0 OR list_contains(transaction_types, cell_value))

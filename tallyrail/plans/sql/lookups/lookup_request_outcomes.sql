WITH requests AS (
    SELECT *, CASE
        WHEN query_type IS NULL OR customer_id IS NULL OR start_date IS NULL OR end_date IS NULL
            THEN 'missing_field'
        WHEN NOT list_bool_and([
            regexp_full_match(time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND try_cast(time AS TIMESTAMP) IS NOT NULL
            FOR time IN [start_date, end_date]
        ]) THEN 'bad_date'
        WHEN query_type NOT IN ('by_customer', 'by_date') THEN 'bad_query_type'
        ELSE 'ok'
    END AS outcome
    FROM lookup_requests
),
cells AS (
    SELECT *, string_split(row_key, '#') AS pieces,
        if(layout = 'by_customer', pieces, [pieces[3], pieces[1], pieces[2]]) AS key
    FROM payment_cells
    WHERE layout IN ('by_customer', 'by_date') AND len(pieces) = 3
)
SELECT request_id, outcome,
    CASE WHEN outcome = 'ok' THEN count(DISTINCT row_key) END AS matched_rows,
    CASE WHEN outcome = 'ok' THEN count(row_key) END AS matched_cells
FROM requests
LEFT JOIN cells ON layout = query_type AND key[1] = customer_id
    AND key[2] BETWEEN start_date AND end_date
    AND (coalesce(len(transaction_types), 0) = 0 OR list_contains(transaction_types, key[3]))
GROUP BY request_id, outcome

WITH requests AS (
    SELECT *
    FROM lookup_requests
    WHERE list_bool_and([
        regexp_full_match(time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND try_cast(time AS TIMESTAMP) IS NOT NULL
        FOR time IN [start_date, end_date]
    ])
),
states AS (
    SELECT row_key, string_split(row_key, '#') AS pieces,
        arg_max(cell_value, ts_micros) FILTER (qualifier = 'payment_type') AS payment_type,
        arg_max(cell_value, ts_micros) FILTER (qualifier = 'value') AS text,
        arg_max(cell_value, ts_micros) FILTER (qualifier = 'status') AS status
    FROM payment_cells
    WHERE layout = 'by_transaction' AND column_family || ':' || qualifier IN (
        'payment_header:payment_type', 'amount_info:value', 'payment_header:status')
    GROUP BY row_key
)
SELECT request_id, row_key, pieces[1] AS transaction_id, payment_type,
    CASE WHEN regexp_full_match(text, '-?[0-9]+([.][0-9]+)?') THEN text::DOUBLE END AS amount,
    status
FROM requests
JOIN states ON pieces[2] = customer_id
WHERE query_type = 'by_transaction' AND len(pieces) = 3
    AND pieces[3] BETWEEN start_date AND end_date
    AND (coalesce(len(transaction_types), 0) = 0 OR list_contains(transaction_types, payment_type))

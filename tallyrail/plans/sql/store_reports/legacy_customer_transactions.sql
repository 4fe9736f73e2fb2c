WITH store_rows AS (
    SELECT row_key, string_split(row_key, '#') AS pieces,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'cf1' AND qualifier = 'base_payment') AS base_text,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'cf1' AND qualifier = 'type_specific_data') AS details_text
    FROM payment_cells
    WHERE layout = 'legacy'
    GROUP BY row_key
),
parsed AS (
    SELECT *,
        CASE WHEN try(json_type(base_text)) = 'OBJECT' THEN base_text END AS base,
        CASE WHEN try(json_type(details_text)) = 'OBJECT' THEN details_text END AS details
    FROM store_rows
)
SELECT row_key, pieces[1] AS customer_id, pieces[2] AS key_date, pieces[3] AS key_type,
    CASE WHEN json_type(base, 'payment_id') = 'VARCHAR' THEN base ->> 'payment_id' END
        AS payment_id,
    CASE WHEN json_type(base, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (base ->> 'amount')::DOUBLE END AS amount,
    CASE WHEN json_type(base, 'currency') = 'VARCHAR' THEN base ->> 'currency' END AS currency,
    CASE WHEN json_type(base, 'status') = 'VARCHAR' THEN base ->> 'status' END AS status,
    map_from_entries(list_sort(map_entries(coalesce(details, '{}')::JSON::MAP(VARCHAR, VARCHAR))))
        AS type_specific,
    (base_text IS NOT NULL AND base IS NULL) OR (details_text IS NOT NULL AND details IS NULL)
        AS has_broken_json
FROM parsed

WITH columns AS (
    SELECT row_key, column_family || '/' || qualifier AS name,
        arg_max(cell_value, ts_micros) AS text
    FROM payment_cells
    WHERE layout = 'by_id'
    GROUP BY ALL
),
store_rows AS (
    SELECT row_key, map_from_entries(list((name, text))) AS cell,
        cell['payment_header/created_at'] AS time,
        cell['amount_info/value'] AS value,
        try_cast(cell['party_info/originator:account_info'] AS JSON) AS account,
        try_cast(cell['type_specific/addenda'] AS JSON) AS addenda
    FROM columns
    GROUP BY row_key
)
SELECT row_key,
    cell['payment_header/payment_type'] AS payment_type,
    cell['payment_header/status'] AS status,
    CASE WHEN regexp_full_match(time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN try_cast(time AS TIMESTAMP) END AS created_at,
    CASE WHEN regexp_full_match(value, '-?[0-9]+([.][0-9]+)?') THEN value::DOUBLE END AS amount,
    cell['amount_info/currency'] AS currency,
    cell['party_info/originator:party_id'] AS customer_id,
    CASE WHEN json_type(account, '$.account_id') = 'VARCHAR' THEN account ->> '$.account_id' END
        AS account_id,
    CASE WHEN json_type(addenda) = 'ARRAY' THEN json_array_length(addenda)::INTEGER END
        AS addenda_count
FROM store_rows

WITH messages AS (
    SELECT DISTINCT message_id, make_timestamp(epoch_us(publish_time)) AS published, payload,
        CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload::JSON END AS object
    FROM rail_messages
),
fields AS (
    SELECT *,
        CASE WHEN json_type(object, 'amount') = 'DOUBLE'
            OR regexp_full_match(object ->> 'amount', '-?[0-9]+([.][0-9]+)?')
            THEN (object ->> 'amount')::DOUBLE END AS amount,
        [
            CASE WHEN json_type(object, key) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                THEN object ->> key END
            FOR key IN ['ach_transaction_id', 'sender_routing_number', 'sender_account_number',
                'receiver_routing_number', 'receiver_account_number', 'customer_id']
        ] AS ids
    FROM messages
    WHERE upper(regexp_extract(object ->> 'payment_type', '^[A-Za-z]+$')) = 'ACH'
)
SELECT message_id, ids[1] AS transaction_id, ids[6] AS customer_id, amount,
    'USD' AS currency,
    ids[2] || ':' || ids[3] AS sender_account,
    ids[4] || ':' || ids[5] AS receiver_account,
    published AS payment_ts,
    object ->> 'sec_code' AS sec_code,
    object ->> 'memo' AS memo,
    object ->> 'company_entry_description' AS company_entry_description,
    if(json_exists(object, 'customer_type'), object ->> 'customer_type', 'INDIVIDUAL')
        AS customer_type
FROM fields
WHERE amount IS NOT NULL AND list_count(ids) = 6

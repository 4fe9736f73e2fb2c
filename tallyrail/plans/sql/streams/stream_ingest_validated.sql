WITH messages AS (
    SELECT DISTINCT message_id, make_timestamp(epoch_us(publish_time)) AS published, payload,
        CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload::JSON END AS object
    FROM payment_messages
),
sound AS (
    SELECT *,
        CASE WHEN json_type(object, 'amount') = 'DOUBLE'
            OR regexp_full_match(object ->> 'amount', '-?[0-9]+([.][0-9]+)?')
            THEN (object ->> 'amount')::DOUBLE END AS amount,
        CASE WHEN regexp_full_match(object ->> 'timestamp',
            '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ?')
            THEN try_cast(object ->> 'timestamp' AS TIMESTAMP) END AS payment_ts
    FROM messages
    WHERE amount IS NOT NULL AND payment_ts IS NOT NULL
        AND list_bool_and([
            json_type(object, key) IS NOT DISTINCT FROM 'VARCHAR'
            FOR key IN ['transaction_id', 'payment_type', 'customer_id', 'currency',
                'sender_account', 'receiver_account', 'status']
        ])
        AND coalesce(json_type(object, 'error_message'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(object, 'metadata'), 'NULL') IN ('VARCHAR', 'NULL')
)
SELECT message_id,
    object ->> 'transaction_id' AS transaction_id,
    object ->> 'payment_type' AS payment_type,
    object ->> 'customer_id' AS customer_id,
    amount,
    object ->> 'currency' AS currency,
    object ->> 'sender_account' AS sender_account,
    object ->> 'receiver_account' AS receiver_account,
    payment_ts,
    payment_ts::DATE AS payment_date,
    object ->> 'status' AS status,
    object ->> 'error_message' AS error_message,
    object ->> 'metadata' AS metadata
FROM sound

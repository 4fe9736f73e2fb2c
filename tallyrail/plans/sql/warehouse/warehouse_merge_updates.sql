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
            '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(object ->> 'timestamp' AS TIMESTAMP) END AS payment_ts
    FROM messages
    WHERE amount IS NOT NULL AND payment_ts IS NOT NULL
        AND list_bool_and([
            json_type(object, key) IS NOT DISTINCT FROM 'VARCHAR'
            FOR key IN ['transaction_id', 'payment_type', 'customer_id', 'currency',
                'sender_account', 'receiver_account', 'status']
        ])
),
candidates AS (
    SELECT transaction_id, status, amount, make_timestamp(epoch_us(payment_ts)) AS payment_ts,
        NULL AS message_id
    FROM payments
    UNION ALL
    SELECT object ->> 'transaction_id', object ->> 'status', amount, payment_ts, message_id
    FROM sound
)
SELECT transaction_id, status, amount, payment_ts,
    CASE
        WHEN message_id IS NULL THEN 'kept'
        WHEN bool_or(message_id IS NULL) OVER (PARTITION BY transaction_id) THEN 'updated'
        ELSE 'inserted'
    END AS change_type
FROM candidates
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY payment_ts DESC, message_id DESC NULLS FIRST, status DESC, amount DESC
)

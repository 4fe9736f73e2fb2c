WITH messages AS (
    SELECT DISTINCT message_id, make_timestamp(epoch_us(publish_time)) AS published, payload,
        CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload::JSON END AS object
    FROM payment_messages
),
checked AS (
    SELECT *,
        CASE WHEN object IS NOT NULL
            THEN ['transaction_id', 'payment_type', 'amount', 'currency', 'timestamp', 'status']
        END AS required,
        [key FOR key IN required IF json_type(object, key) IS NULL] AS missing_keys,
        [key FOR key IN required IF json_type(object, key) = 'NULL'] AS null_keys
    FROM messages
)
SELECT message_id,
    CASE
        WHEN object IS NULL THEN 'unparsable'
        WHEN len(missing_keys) > 0 THEN 'missing_fields'
        ELSE 'ok'
    END AS verdict,
    missing_keys, null_keys
FROM checked

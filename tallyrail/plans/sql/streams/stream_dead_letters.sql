WITH messages AS (
    SELECT DISTINCT message_id, make_timestamp(epoch_us(publish_time)) AS published, payload,
        CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload::JSON END AS object
    FROM rail_messages
),
rails (rail, keys) AS (
    VALUES
        ('ACH', ['ach_transaction_id', 'customer_id', 'sender_routing_number',
            'sender_account_number', 'receiver_routing_number', 'receiver_account_number']),
        ('WIRE', ['wire_id', 'customer_id', 'sender_bank_code', 'sender_account',
            'receiver_bank_code', 'receiver_account']),
        ('RTP', ['rtp_id', 'customer_id', 'sender_bank_id', 'sender_account', 'receiver_bank_id',
            'receiver_account'])
),
checked AS (
    SELECT *,
        CASE WHEN json_type(object, 'amount') = 'DOUBLE'
            OR regexp_full_match(object ->> 'amount', '-?[0-9]+([.][0-9]+)?')
            THEN (object ->> 'amount')::DOUBLE END AS amount,
        [
            key FOR key IN keys
            IF coalesce(json_type(object, key), 'NULL') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT')
        ]
            || if(amount IS NULL, ['amount'], [])
            || if(rail = 'WIRE' AND json_type(object, 'currency') != 'VARCHAR', ['currency'], [])
            AS bad_keys
    FROM messages
    LEFT JOIN rails ON rail = upper(regexp_extract(object ->> 'payment_type', '^[A-Za-z]+$'))
)
SELECT message_id,
    CASE
        WHEN object IS NULL THEN 'parse'
        WHEN rail IS NULL THEN 'unknown_type'
        WHEN len(bad_keys) > 0 THEN 'invalid_fields'
    END AS error_type,
    CASE error_type
        WHEN 'parse' THEN
            'payload is not one valid JSON object within the parser''s limits of depth and length'
        WHEN 'unknown_type' THEN 'payment_type is none of ACH, WIRE, RTP'
        ELSE 'missing or invalid: ' || array_to_string(bad_keys, ', ')
    END AS error_message,
    payload AS raw_data,
    published AS error_ts
FROM checked
WHERE error_type IS NOT NULL

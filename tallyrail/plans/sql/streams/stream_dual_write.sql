WITH messages AS (
    SELECT DISTINCT message_id, make_timestamp(epoch_us(publish_time)) AS published, payload,
        CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload::JSON END AS object
    FROM payment_messages
),
sound AS (
    SELECT *, object ->> 'sender_account' AS sender, object ->> 'receiver_account' AS receiver,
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
        AND json_type(object, 'metadata') = 'VARCHAR'
        AND try(json_type(object ->> 'metadata')) = 'OBJECT'
),
cells AS (
    SELECT *, unnest([
        ['transaction_info', 'transaction_id', object ->> 'transaction_id'],
        ['transaction_info', 'payment_type', object ->> 'payment_type'],
        ['transaction_info', 'amount', regexp_extract(payload, '"amount":\s*"?([-+.0-9eE]+)', 1)],
        ['transaction_info', 'currency', object ->> 'currency'],
        ['transaction_info', 'timestamp', object ->> 'timestamp'],
        ['transaction_info', 'status', object ->> 'status'],
        ['account_info', 'sender_account', sender],
        ['account_info', 'receiver_account', receiver],
        ['account_info', 'customer_id', object ->> 'customer_id'],
        ['metadata', 'processing:processed_timestamp', strftime(published, '%Y-%m-%d %H:%M:%S')],
        ['metadata', 'processing:processor_version', '1.0.0'],
        ['metadata', 'processing:environment', 'development'],
        ['metadata', 'payment_analysis:amount_category',
            CASE WHEN amount < 100 THEN 'small' WHEN amount < 1000 THEN 'medium' ELSE 'large' END],
        ['metadata', 'payment_analysis:amount_cents', trunc(amount * 100)::HUGEINT::VARCHAR],
        ['metadata', 'payment_analysis:is_high_value', if(amount >= 1000, 'True', 'False')],
        ['metadata', 'account_analysis:accounts_match', if(sender = receiver, 'True', 'False')],
        ['metadata', 'account_analysis:account_prefix', left(sender, 3)],
        ['metadata', 'account_analysis:is_internal',
            if(left(sender, 3) = left(receiver, 3), 'True', 'False')]
    ]) AS cell
    FROM sound
)
SELECT message_id,
    concat_ws('#', object ->> 'customer_id', replace(object ->> 'timestamp', ' ', 'T'),
        object ->> 'payment_type') AS row_key,
    cell[1] AS column_family, cell[2] AS qualifier, cell[3] AS cell_value
FROM cells

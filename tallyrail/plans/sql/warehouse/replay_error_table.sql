WITH payloads AS (
    SELECT raw_data, count(*) AS attempts,
        make_timestamp(epoch_us(min(error_ts))) AS first_error_ts,
        CASE WHEN try(json_type(raw_data)) = 'OBJECT' THEN raw_data::JSON END AS object
    FROM payment_errors
    GROUP BY raw_data
),
sound AS (
    SELECT *, object ->> 'transaction_id' AS transaction_id,
        CASE WHEN json_type(object, 'amount') = 'DOUBLE'
            OR regexp_full_match(object ->> 'amount', '-?[0-9]+([.][0-9]+)?')
            THEN (object ->> 'amount')::DOUBLE END AS amount,
        CASE WHEN regexp_full_match(object ->> 'timestamp',
            '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(object ->> 'timestamp' AS TIMESTAMP) END AS payment_ts
    FROM payloads
    WHERE amount IS NOT NULL AND payment_ts IS NOT NULL
        AND list_bool_and([
            json_type(object, key) IS NOT DISTINCT FROM 'VARCHAR'
            FOR key IN ['transaction_id', 'payment_type', 'customer_id', 'currency',
                'sender_account', 'receiver_account', 'status']
        ])
)
SELECT raw_data, attempts, first_error_ts,
    CASE
        WHEN transaction_id IS NULL THEN 'still_invalid'
        WHEN transaction_id IN (SELECT transaction_id FROM payments) THEN 'already_stored'
        WHEN row_number() OVER (PARTITION BY transaction_id ORDER BY first_error_ts, raw_data) > 1
            THEN 'duplicate'
        ELSE 'recovered'
    END AS outcome,
    transaction_id, amount
FROM payloads
LEFT JOIN sound USING (raw_data, attempts, first_error_ts)

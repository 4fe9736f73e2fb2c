WITH deliveries AS (
    SELECT message_id, make_timestamp(epoch_us(publish_time)) AS published, payload,
        CASE WHEN try(json_type(payload, '$.transaction_id')) = 'VARCHAR'
            THEN payload ->> '$.transaction_id' END AS transaction_id
    FROM payment_messages
)
SELECT transaction_id,
    first(message_id ORDER BY published, message_id) AS message_id,
    min(published) AS publish_time,
    first(payload ORDER BY published, message_id) AS payload,
    count(*) AS deliveries,
    count(DISTINCT message_id) AS messages
FROM deliveries
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id

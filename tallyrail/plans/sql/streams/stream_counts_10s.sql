WITH messages AS (
    SELECT DISTINCT message_id, make_timestamp(epoch_us(publish_time)) AS published, payload,
        CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload::JSON END AS object
    FROM payment_messages
)
SELECT time_bucket(INTERVAL 10 SECOND, published) AS window_start,
    window_start + INTERVAL 10 SECOND AS window_end,
    count(*) AS messages,
    count(object) AS parsed_messages
FROM messages
GROUP BY window_start

WITH messages AS (
    SELECT DISTINCT message_id, make_timestamp(epoch_us(publish_time)) AS published, payload,
        CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload::JSON END AS object
    FROM payment_messages
),
windowed AS (
    SELECT date_trunc('minute', try_cast(object ->> 'timestamp' AS TIMESTAMP)) AS window_start,
        epoch_us(published) - epoch_us(window_start + INTERVAL 1 MINUTE) AS micros_after_end
    FROM messages
    WHERE regexp_full_match(object ->> 'timestamp',
        '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
)
SELECT window_start,
    count(*) FILTER (micros_after_end < 0) AS on_time,
    count(*) FILTER (micros_after_end >= 0) AS late,
    max(micros_after_end // 1000) FILTER (micros_after_end >= 0) AS max_lateness_ms
FROM windowed
WHERE window_start IS NOT NULL
GROUP BY window_start

WITH RECURSIVE messages AS (
    SELECT DISTINCT message_id, make_timestamp(epoch_us(publish_time)) AS published, payload,
        CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload::JSON END AS object
    FROM payment_messages
),
complete AS (
    SELECT time_bucket(INTERVAL 30 SECOND, published) AS window_start, published
    FROM messages
    WHERE list_has_all(
        json_keys(object),
        ['transaction_id', 'payment_type', 'amount', 'currency', 'timestamp', 'status']
    )
),
panes AS (
    SELECT window_start, 0 AS pane_index, min(published) AS opened_at FROM complete GROUP BY ALL
    UNION ALL
    SELECT window_start, pane_index + 1, min(published)
    FROM panes
    JOIN complete USING (window_start)
    WHERE published >= opened_at + INTERVAL 5 SECOND
    GROUP BY ALL
)
SELECT window_start, pane_index, opened_at,
    least(opened_at + INTERVAL 5 SECOND, window_start + INTERVAL 30 SECOND) AS fired_at,
    fired_at < window_start + INTERVAL 30 SECOND AS is_early,
    count(*) AS messages
FROM panes
JOIN complete USING (window_start)
WHERE published >= opened_at AND published < opened_at + INTERVAL 5 SECOND
GROUP BY window_start, pane_index, opened_at

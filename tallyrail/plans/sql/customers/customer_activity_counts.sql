SELECT c_custkey, c_name, event_type AS activity, coalesce(events, 0) AS events
FROM customer
LEFT JOIN (
    SELECT user_id, event_type, count(*) AS events
    FROM events
    WHERE event_type IS NOT NULL
    GROUP BY ALL
) ON user_id = c_custkey

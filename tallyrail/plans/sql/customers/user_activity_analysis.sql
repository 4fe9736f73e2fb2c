WITH counts AS (SELECT user_id, event_type, count(*) AS times FROM events GROUP BY ALL)
SELECT user_id,
    sum(times)::BIGINT AS activity_count,
    first(event_type ORDER BY times DESC, event_type) FILTER (event_type IS NOT NULL)
        AS top_activity,
    (SELECT count(*) FROM events) AS total_activities,
    (
        SELECT event_type
        FROM events
        WHERE event_type IS NOT NULL
        GROUP BY event_type
        ORDER BY count(*) DESC, event_type
        LIMIT 1
    ) AS overall_top_activity
FROM counts
GROUP BY user_id

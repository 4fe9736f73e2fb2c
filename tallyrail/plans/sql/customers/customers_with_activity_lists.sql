SELECT c_custkey, c_name,
    coalesce(list(event_type ORDER BY event_type) FILTER (event_type IS NOT NULL), [])
        AS activities,
    count(event_type) AS activity_count
FROM customer
LEFT JOIN events ON user_id = c_custkey
GROUP BY ALL

WITH windowed AS (
    SELECT time_bucket(INTERVAL 30 SECOND, ts) - to_seconds(unnest([0, 30])) AS window_start, value
    FROM events
    WHERE ts IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end,
    count(*) AS event_count, avg(value) AS mean_value
FROM windowed
GROUP BY window_start

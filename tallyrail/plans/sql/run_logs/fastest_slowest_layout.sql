WITH runs AS (
    SELECT DISTINCT *, CASE WHEN status = 'success' THEN execution_time_ms END AS ms
    FROM query_log
)
SELECT batch_id, count(*) AS runs,
    first(layout ORDER BY ms, run_id) AS fastest_layout,
    min(ms) AS fastest_ms,
    last(layout ORDER BY ms, run_id) AS slowest_layout,
    max(ms) AS slowest_ms,
    slowest_ms - fastest_ms AS difference_ms
FROM runs
WHERE ms IS NOT NULL
GROUP BY batch_id

WITH runs AS (
    SELECT DISTINCT *, CASE WHEN status = 'success' THEN execution_time_ms END AS ms
    FROM query_log
)
SELECT run_id, query_type,
    (count(*) OVER span)::INTEGER AS span_runs,
    avg(ms) OVER span AS rolling_avg_ms,
    max(ms) OVER span AS rolling_max_ms
FROM runs
WHERE ms IS NOT NULL
WINDOW span AS (PARTITION BY query_type ORDER BY start_time, run_id ROWS 99 PRECEDING)

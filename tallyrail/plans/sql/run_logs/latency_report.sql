WITH runs AS (
    SELECT DISTINCT *, CASE WHEN status = 'success' THEN execution_time_ms END AS ms
    FROM query_log
)
SELECT query_type,
    count(*) AS total_queries,
    count(*) FILTER (status = 'success') AS successful_queries,
    total_queries - successful_queries AS failed_queries,
    100 * successful_queries / total_queries AS success_rate,
    avg(ms) AS avg_ms,
    quantile_cont(ms, 0.5) AS median_ms,
    quantile_cont(ms, 0.95) AS p95_ms,
    quantile_cont(ms, 0.99) AS p99_ms,
    min(ms) AS min_ms,
    max(ms) AS max_ms
FROM runs
GROUP BY query_type
HAVING count(ms) > 0

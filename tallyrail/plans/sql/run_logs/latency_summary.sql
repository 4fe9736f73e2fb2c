WITH runs AS (
    SELECT DISTINCT *, CASE WHEN status = 'success' THEN execution_time_ms END AS ms
    FROM query_log
),
by_type AS (
    SELECT query_type, count(*) AS total,
        100 * count(*) FILTER (status = 'success') / total AS rate,
        avg(ms) AS mean, quantile_cont(ms, [0.5, 0.95, 0.99]) AS percentiles
    FROM runs
    GROUP BY query_type
    HAVING count(ms) > 0
)
SELECT coalesce(sum(total), 0)::BIGINT AS total_queries,
    avg(rate) AS success_rate,
    avg(mean) AS avg_ms,
    median(percentiles[1]) AS median_ms,
    avg(percentiles[2]) AS p95_ms,
    avg(percentiles[3]) AS p99_ms,
    first(query_type ORDER BY mean, query_type) AS best_query_type,
    first(query_type ORDER BY mean DESC, query_type) AS worst_query_type
FROM by_type

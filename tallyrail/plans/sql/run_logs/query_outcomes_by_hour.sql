WITH runs AS (
    SELECT DISTINCT *, CASE WHEN status = 'success' THEN execution_time_ms END AS ms
    FROM query_log
)
SELECT date_trunc('hour', make_timestamp(epoch_us(start_time))) AS hour_start, query_type,
    count(*) FILTER (status = 'success') AS successes,
    count(*) - successes AS failures,
    100 * failures / count(*) AS error_pct,
    count(*) / 3600 AS runs_per_second,
    coalesce(sum(row_count) FILTER (status = 'success'), 0)::BIGINT AS rows_returned,
    min(ms) AS min_ms,
    avg(ms) AS avg_ms,
    max(ms) AS max_ms
FROM runs
GROUP BY hour_start, query_type

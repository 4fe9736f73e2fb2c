WITH runs AS (SELECT *, coalesce(matched_rows, 0) AS matches FROM filter_runs)
SELECT layout,
    count(*) AS total_queries,
    count(*) FILTER (matches > 0) AS matching_queries,
    100 * matching_queries / total_queries AS match_pct,
    avg(matches) AS avg_matches,
    first(run_id ORDER BY matches DESC, run_id) AS best_run_id,
    first(test_case ORDER BY matches DESC, run_id) AS best_test_case,
    max(matches) AS best_matches
FROM runs
GROUP BY layout

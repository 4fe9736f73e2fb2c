SELECT layout, filter_type,
    count(*) AS total_tests,
    count(*) FILTER (error_text IS NULL) AS successful_tests,
    100 * successful_tests / total_tests AS success_pct,
    coalesce(avg(coalesce(matched_rows, 0)) FILTER (error_text IS NULL), 0) AS avg_matches,
    coalesce(max(matched_rows) FILTER (error_text IS NULL), 0) AS max_matches
FROM filter_runs
GROUP BY layout, filter_type

WITH columns AS (
    SELECT layout, row_key, column_family, qualifier,
        count(*) AS versions, max(ts_micros) AS written
    FROM payment_cells
    GROUP BY ALL
)
SELECT layout, row_key,
    sum(versions)::BIGINT AS cell_count,
    count(*)::INTEGER AS column_count,
    list_sort(list(column_family || ':' || qualifier)) AS column_names,
    max(versions) AS max_versions,
    max(written) AS last_write_micros
FROM columns
GROUP BY ALL

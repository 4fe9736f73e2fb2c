WITH store_rows AS (
    SELECT layout, row_key, count(*) AS cells, list(DISTINCT column_family) AS row_families
    FROM payment_cells
    GROUP BY ALL
)
SELECT layout,
    count(*) AS row_count,
    sum(cells)::BIGINT AS cell_count,
    min(row_key, 5) AS first_keys,
    list_sort(list_distinct(flatten(list(row_families)))) AS families,
    first(row_key ORDER BY cells DESC, row_key) AS largest_row_key,
    max(cells) AS largest_row_cells
FROM store_rows
GROUP BY layout

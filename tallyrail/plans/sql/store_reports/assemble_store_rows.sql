WITH columns AS (
    SELECT layout, row_key, column_family, qualifier, arg_max(cell_value, ts_micros) AS newest
    FROM payment_cells
    GROUP BY ALL
),
families AS (
    SELECT layout, row_key, column_family, count(*) AS size,
        map_from_entries(list((qualifier, newest) ORDER BY qualifier)) AS content
    FROM columns
    GROUP BY ALL
)
SELECT layout, row_key,
    map_from_entries(list((column_family, content) ORDER BY column_family)) AS row_data,
    sum(size)::INTEGER AS column_count
FROM families
GROUP BY ALL

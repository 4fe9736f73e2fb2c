WITH copies AS (
    SELECT layout, row_key,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'payment_header' AND qualifier = 'payment_id') AS payment_id,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'payment_header' AND qualifier = 'status') AS status
    FROM payment_cells
    WHERE layout IN ('by_customer', 'by_date', 'by_transaction', 'by_id', 'by_id_date')
    GROUP BY ALL
),
held AS (
    SELECT payment_id, list(layout) AS layouts, list_sort(list_distinct(list(status))) AS statuses
    FROM copies
    WHERE payment_id IS NOT NULL
    GROUP BY payment_id
)
SELECT payment_id,
    list_filter(
        ['by_customer', 'by_date', 'by_id', 'by_id_date', 'by_transaction'],
        lambda name: NOT list_contains(layouts, name)
    ) AS missing_layouts,
    statuses
FROM held
WHERE len(missing_layouts) > 0 OR len(statuses) > 1

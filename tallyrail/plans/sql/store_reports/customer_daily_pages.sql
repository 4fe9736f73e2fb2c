WITH keyed AS (
    SELECT *, string_split(row_key, '#') AS pieces,
        pieces[1] AS customer_id, pieces[3] AS payment_type,
        try_cast(regexp_extract(pieces[2], '^\d{4}-\d\d-\d\d') AS DATE) AS payment_date
    FROM payment_cells
    WHERE layout = 'by_customer' AND len(pieces) = 3 AND payment_date IS NOT NULL
),
paged AS (
    SELECT DISTINCT customer_id, payment_date, payment_type, cell_value,
        (dense_rank() OVER (PARTITION BY customer_id, payment_date, payment_type
                            ORDER BY cell_value) - 1) // 100 AS page
    FROM keyed
    WHERE column_family = 'payment_header' AND qualifier = 'payment_id' AND cell_value IS NOT NULL
)
SELECT customer_id, payment_date, payment_type, page, list_sort(list(cell_value)) AS payment_ids
FROM paged
GROUP BY ALL

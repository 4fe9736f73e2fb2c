WITH keyed AS (
    SELECT *, string_split(row_key, '#') AS pieces,
        pieces[1] AS customer_id, pieces[3] AS payment_type,
        try_cast(regexp_extract(pieces[2], '^\d{4}-\d\d-\d\d') AS DATE) AS payment_date
    FROM payment_cells
    WHERE layout = 'by_customer' AND len(pieces) = 3 AND payment_date IS NOT NULL
)
SELECT customer_id, payment_date, payment_type,
    count(DISTINCT row_key) AS payment_rows,
    min(pieces[2]) AS first_time,
    max(pieces[2]) AS last_time,
    list_sort(list_distinct(list(
        CASE WHEN column_family = 'payment_header' AND qualifier = 'payment_id' THEN cell_value END
    ))) AS payment_ids
FROM keyed
GROUP BY ALL

WITH keyed AS (
    SELECT *, string_split(row_key, '#') AS pieces,
        pieces[2] AS payment_type, pieces[3] AS customer_id,
        try_cast(regexp_extract(pieces[1], '^\d{4}-\d\d-\d\d') AS DATE) AS payment_date
    FROM payment_cells
    WHERE layout = 'by_date' AND len(pieces) = 3 AND payment_date IS NOT NULL
)
SELECT payment_date,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT row_key) AS payment_rows
FROM keyed
GROUP BY payment_date

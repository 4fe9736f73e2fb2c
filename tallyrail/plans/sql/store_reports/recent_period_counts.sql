WITH keyed AS (
    SELECT *, string_split(row_key, '#') AS pieces,
        pieces[2] AS payment_type, pieces[3] AS customer_id,
        try_cast(regexp_extract(pieces[1], '^\d{4}-\d\d-\d\d') AS DATE) AS payment_date
    FROM payment_cells
    WHERE layout = 'by_date' AND len(pieces) = 3 AND payment_date IS NOT NULL
),
periods (period, first_day, last_day) AS (
    VALUES
        ('last_7_days', DATE '2024-03-24', DATE '2024-03-31'),
        ('month_to_date', DATE '2024-03-01', DATE '2024-03-31')
)
SELECT period, first_day, last_day,
    count(DISTINCT row_key) AS payment_rows,
    count(DISTINCT customer_id) AS customers
FROM periods
LEFT JOIN keyed ON payment_date BETWEEN first_day AND last_day
GROUP BY ALL

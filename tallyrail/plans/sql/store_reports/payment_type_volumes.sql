WITH keyed AS (
    SELECT *, string_split(row_key, '#') AS pieces,
        pieces[2] AS payment_type, pieces[3] AS customer_id,
        try_cast(regexp_extract(pieces[1], '^\d{4}-\d\d-\d\d') AS DATE) AS payment_date
    FROM payment_cells
    WHERE layout = 'by_date' AND len(pieces) = 3 AND payment_date IS NOT NULL
),
store_rows AS (
    SELECT row_key, payment_date, payment_type,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'amount_info' AND qualifier = 'currency') AS currency,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'amount_info' AND qualifier = 'value') AS text,
        CASE WHEN regexp_full_match(text, '-?[0-9]+([.][0-9]+)?') THEN text::DOUBLE END AS amount
    FROM keyed
    GROUP BY row_key, payment_date, payment_type
)
SELECT payment_date, payment_type, coalesce(currency, '') AS currency,
    count(*) AS payment_rows,
    count(amount) AS priced_rows,
    sum(amount) AS total_amount,
    avg(amount) AS avg_amount
FROM store_rows
GROUP BY ALL

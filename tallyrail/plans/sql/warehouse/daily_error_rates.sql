WITH dated AS (
    SELECT *, make_timestamp(epoch_us(error_ts))::DATE AS error_date,
        count(*) OVER (PARTITION BY error_date, error_type, error_message) AS times
    FROM payment_errors
),
stored AS (
    SELECT make_timestamp(epoch_us(payment_ts))::DATE AS error_date, count(*) AS payments
    FROM payments
    GROUP BY error_date
)
SELECT error_date, error_type,
    count(*) AS errors,
    count(DISTINCT raw_data) AS distinct_payloads,
    first(error_message ORDER BY times DESC, error_message) AS top_message,
    coalesce(payments, 0) AS stored_payments,
    1000 * errors / payments AS errors_per_1000
FROM dated
LEFT JOIN stored USING (error_date)
GROUP BY error_date, error_type, payments

SELECT make_timestamp(epoch_us(payment_ts))::DATE AS payment_date, currency,
    count(*) AS row_count,
    count(DISTINCT transaction_id) AS transactions,
    sum(amount) AS total_amount,
    make_timestamp(epoch_us(min(payment_ts))) AS first_ts,
    make_timestamp(epoch_us(max(payment_ts))) AS last_ts,
    count(*) FILTER (error_message IS NULL) AS null_errors,
    count(*) FILTER (error_message = '') AS empty_errors,
    coalesce(sum(length(metadata)), 0)::BIGINT AS metadata_chars
FROM payments
GROUP BY payment_date, currency

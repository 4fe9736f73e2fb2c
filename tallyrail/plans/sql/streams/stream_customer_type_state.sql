SELECT customer_id, payment_type, customer_id || '#' || payment_type AS row_key, transaction_id,
    amount, status, make_timestamp(epoch_us(payment_ts)) AS payment_ts,
    count(*) OVER (PARTITION BY customer_id, payment_type) AS versions
FROM payments
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id, payment_type
    ORDER BY payments.payment_ts DESC, transaction_id DESC, status DESC, amount DESC
)

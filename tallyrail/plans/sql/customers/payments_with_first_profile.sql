WITH first_profiles AS (
    SELECT DISTINCT ON (customer_id) * FROM customer_profiles ORDER BY profile_id
)
SELECT transaction_id, customer_id, make_timestamp(epoch_us(payment_ts)) AS payment_ts, amount,
    profile_id, full_name, email
FROM payments
JOIN first_profiles USING (customer_id)

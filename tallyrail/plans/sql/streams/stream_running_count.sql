SELECT if(grouping(payment_type) = 1, 'all', 'type') AS scope, payment_type,
    count(*) AS row_count,
    make_timestamp(epoch_us(max(payment_ts))) AS last_payment_ts
FROM payments
GROUP BY ROLLUP (payment_type)
HAVING row_count > 0

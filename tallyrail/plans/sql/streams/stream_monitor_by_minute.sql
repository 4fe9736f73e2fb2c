WITH parsed AS (
    SELECT *, CASE WHEN try(json_type(metadata)) = 'OBJECT' THEN metadata::JSON END AS object,
        CASE WHEN json_type(object, 'channel') = 'VARCHAR' THEN object ->> 'channel' END
            AS channel,
        CASE WHEN json_type(object, 'processing_time') = 'DOUBLE'
            OR regexp_full_match(object ->> 'processing_time', '-?[0-9]+([.][0-9]+)?')
            THEN (object ->> 'processing_time')::DOUBLE END AS processing_time
    FROM payments
)
SELECT date_trunc('minute', make_timestamp(epoch_us(payment_ts))) AS window_start,
    count(*) AS total_records,
    avg(amount) AS avg_amount,
    min(amount) AS min_amount,
    max(amount) AS max_amount,
    count(DISTINCT customer_id) AS unique_customers,
    count(*) FILTER (status = 'COMPLETED') AS completed_count,
    count(*) FILTER (status = 'PENDING') AS pending_count,
    count(*) FILTER (status = 'FAILED') AS failed_count,
    coalesce(avg(processing_time), 0) AS avg_processing_time,
    coalesce(string_agg(DISTINCT channel, ',' ORDER BY channel), '') AS channels
FROM parsed
GROUP BY window_start

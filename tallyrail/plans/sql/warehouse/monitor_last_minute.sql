WITH recent AS (
    SELECT *, CASE WHEN try(json_type(metadata)) = 'OBJECT' THEN metadata::JSON END AS object,
        CASE WHEN json_type(object, 'channel') = 'VARCHAR' THEN object ->> 'channel' END
            AS channel,
        CASE WHEN json_type(object, 'region') = 'VARCHAR' THEN object ->> 'region' END AS region,
        CASE WHEN json_type(object, 'processing_time') = 'DOUBLE'
            OR regexp_full_match(object ->> 'processing_time', '-?[0-9]+([.][0-9]+)?')
            THEN (object ->> 'processing_time')::DOUBLE END AS processing_time,
        CASE WHEN regexp_full_match(object ->> 'retry_count', '-?[0-9]+')
            THEN (object ->> 'retry_count')::DOUBLE END AS retry_count
    FROM payments
    WHERE make_timestamp(epoch_us(payment_ts)) >= TIMESTAMP '2024-03-31 23:59:00'
)
SELECT count(*) AS total_records,
    count(*) / 60 AS records_per_second,
    coalesce(avg(amount), 0) AS avg_amount,
    coalesce(min(amount), 0) AS min_amount,
    coalesce(max(amount), 0) AS max_amount,
    count(DISTINCT payment_type) AS unique_payment_types,
    count(DISTINCT customer_id) AS unique_customers,
    count(*) FILTER (status = 'COMPLETED') AS completed_count,
    count(*) FILTER (status = 'PENDING') AS pending_count,
    count(*) FILTER (status = 'FAILED') AS failed_count,
    100 * completed_count / nullif(completed_count + pending_count + failed_count, 0)
        AS completed_pct,
    100 * pending_count / nullif(completed_count + pending_count + failed_count, 0) AS pending_pct,
    100 * failed_count / nullif(completed_count + pending_count + failed_count, 0) AS failed_pct,
    coalesce(avg(processing_time), 0) AS avg_processing_time,
    coalesce(avg(retry_count), 0) AS avg_retry_count,
    coalesce(string_agg(DISTINCT payment_type, ',' ORDER BY payment_type), '') AS payment_types,
    coalesce(string_agg(DISTINCT currency, ',' ORDER BY currency), '') AS currencies,
    coalesce(string_agg(DISTINCT channel, ',' ORDER BY channel), '') AS channels,
    coalesce(string_agg(DISTINCT region, ',' ORDER BY region), '') AS regions
FROM recent

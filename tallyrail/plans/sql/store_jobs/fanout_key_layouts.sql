WITH timed AS (
    SELECT *,
        replace(strftime(make_timestamp(epoch_us(payment_ts)), '%Y-%m-%dT%H:%M:%S.%f+00:00'),
            '.000000', '') AS time,
        CASE WHEN try(json_type(metadata)) = 'OBJECT' THEN metadata ELSE '{}' END AS object
    FROM payments
),
keyed AS (
    SELECT *, unnest(map_entries(MAP {
        'customer_time_type': customer_id || '#' || time || '#' || payment_type,
        'customer_time': customer_id || '#' || time,
        'time_customer': time || '#' || customer_id,
        'transaction': transaction_id,
        'customer_type': customer_id || '#' || payment_type
    })) AS place
    FROM timed
)
SELECT place.key AS layout, place.value AS row_key, transaction_id,
    CASE WHEN amount::VARCHAR NOT LIKE '%e%' THEN amount::VARCHAR
        ELSE regexp_replace(amount::VARCHAR::DECIMAL(38, 17)::VARCHAR, '(\.\d+?)0+$', '\1')
    END AS amount_text,
    (9 + list_unique(json_keys(object)))::INTEGER AS cell_count
FROM keyed

WITH stripped AS (
    SELECT profile_id, customer_id,
        regexp_replace(COLUMNS('^(full_name|age|email)$'),
            '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
    FROM customer_profiles
)
SELECT profile_id, customer_id, full_name, try_cast(age AS BIGINT) AS age,
    coalesce(lower(replace(email, 'İ', 'i' || chr(775))), '') AS email
FROM stripped
WHERE full_name != '' AND regexp_full_match(age, '[+-]?[0-9]+') AND try_cast(age AS BIGINT) > 0

WITH stored AS (
    SELECT row_key,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'payment_header' AND qualifier = 'status') AS status,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'payment_header' AND qualifier = 'updated_at') AS updated_at,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'amount_info' AND qualifier = 'currency') AS currency,
        arg_max(cell_value, ts_micros)
            FILTER (column_family = 'amount_info' AND qualifier = 'value') AS text,
        CASE WHEN regexp_full_match(text, '-?[0-9]+([.][0-9]+)?') THEN text::DOUBLE END AS amount,
        count(*) FILTER (column_family = 'payment_header' AND qualifier = 'status') AS statuses
    FROM payment_cells
    WHERE layout = 'by_id'
    GROUP BY row_key
),
extracted AS (
    SELECT payment_header.payment_id AS row_key,
        arg_max(payment_header.status, record_id) AS status,
        arg_max(payment_header.updated_at, record_id) AS updated_at,
        arg_max(amount.currency, record_id) AS currency,
        arg_max(amount.value, record_id) AS value,
        count(payment_header.status) AS statuses
    FROM payment_records
    WHERE payment_header.payment_id IS NOT NULL AND payment_header.payment_type IS NOT NULL
        AND payment_header.created_at IS NOT NULL AND parties.originator.party_id IS NOT NULL
    GROUP BY row_key
)
SELECT row_key,
    CASE
        WHEN stored.row_key IS NULL THEN 'inserted'
        WHEN extracted.row_key IS NULL THEN 'untouched'
        ELSE 'updated'
    END AS change_type,
    coalesce(extracted.status, stored.status) AS status,
    coalesce(extracted.updated_at, stored.updated_at) AS updated_at,
    coalesce(extracted.currency, stored.currency) AS currency,
    coalesce(extracted.value, stored.amount) AS amount,
    coalesce(extracted.statuses, 0) + coalesce(stored.statuses, 0) AS status_versions
FROM stored
FULL JOIN extracted USING (row_key)

WITH records AS (
    SELECT record_id, unnest(payment_header), unnest(amount), unnest(parties.originator),
        unnest(type_specific_data)
    FROM payment_records
    WHERE payment_header.payment_id IS NOT NULL AND payment_header.payment_type IS NOT NULL
        AND payment_header.created_at IS NOT NULL AND parties.originator.party_id IS NOT NULL
),
keyed AS (
    SELECT *, unnest(map_entries(MAP {
        'by_customer': party_id || '#' || created_at || '#' || payment_type,
        'by_date': created_at || '#' || payment_type || '#' || party_id,
        'by_transaction': payment_id || '#' || party_id || '#' || created_at,
        'by_id': payment_id,
        'by_id_date': payment_id || '#' || created_at
    })) AS place
    FROM records
),
cells AS (
    SELECT record_id, place, unnest([
        ['payment_header', 'payment_id', payment_id],
        ['payment_header', 'payment_type', payment_type],
        ['payment_header', 'version', version],
        ['payment_header', 'created_at', created_at],
        ['payment_header', 'updated_at', updated_at],
        ['payment_header', 'status', status],
        ['amount_info', 'value', CASE WHEN value::VARCHAR NOT LIKE '%e%' THEN value::VARCHAR
            ELSE regexp_replace(value::VARCHAR::DECIMAL(38, 17)::VARCHAR, '(\.\d+?)0+$', '\1')
        END],
        ['amount_info', 'currency', currency],
        ['party_info', 'originator:party_id', party_id],
        ['party_info', 'originator:party_type', party_type],
        ['party_info', 'originator:account_info', to_json(account_info)::VARCHAR],
        ['type_specific', 'sec_code', sec_code],
        ['type_specific', 'addenda', to_json(addenda)::VARCHAR],
        ['type_specific', 'message_type', message_type],
        ['type_specific', 'charges_instruction', charges_instruction]
    ]) AS cell
    FROM keyed
)
SELECT place.key AS layout, place.value AS row_key, cell[1] AS column_family, cell[2] AS qualifier,
    arg_max(cell[3], record_id) AS cell_value, count(*) AS versions
FROM cells
WHERE cell[3] IS NOT NULL
GROUP BY ALL

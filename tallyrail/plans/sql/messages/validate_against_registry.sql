WITH messages AS (
    SELECT DISTINCT message_id, make_timestamp(epoch_us(publish_time)) AS published, payload,
        CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload::JSON END AS object
    FROM rail_messages
),
registry (schema_name, required, optional) AS (
    VALUES
        (
            'ACH',
            ['ach_transaction_id', 'receiver_account_number', 'receiver_routing_number',
                'sender_account_number', 'sender_routing_number'],
            ['memo', 'sec_code', 'company_entry_description']
        ),
        (
            'WIRE',
            ['wire_id', 'currency', 'beneficiary_account', 'beneficiary_bank_code',
                'originator_account', 'originator_bank_code'],
            ['correspondent_bank_code', 'purpose_of_payment', 'charges_details']
        ),
        (
            'RTP',
            ['rtp_id', 'currency', 'creditor_account', 'debtor_account', 'settlement_date'],
            ['purpose_code', 'remittance_information', 'end_to_end_id']
        )
),
checked AS (
    SELECT message_id, schema_name,
        CASE WHEN schema_name IS NOT NULL THEN list_sort(
            [key FOR key IN required IF json_type(object, key) IS DISTINCT FROM 'VARCHAR']
            || [key FOR key IN optional IF json_type(object, key) != 'VARCHAR']
            || if(json_type(object, 'amount') = 'DOUBLE', [], ['amount'])
        ) END AS bad_fields
    FROM messages
    LEFT JOIN registry
        ON schema_name = upper(regexp_extract(object ->> 'payment_type', '^[A-Za-z]+$'))
)
SELECT message_id, schema_name, coalesce(len(bad_fields) = 0, false) AS is_valid, bad_fields
FROM checked

WITH cells AS (
    SELECT *, make_timestamp(ts_micros) AS written, cell_value >= '10000.00' AS is_high,
        bool_or(cell_value >= '10000.00') OVER store_row AS row_is_high,
        row_number() OVER store_row AS place
    FROM payment_cells
    WINDOW store_row AS (PARTITION BY layout, row_key)
),
layouts (layout) AS (
    VALUES ('by_customer'), ('by_date'), ('by_transaction'), ('by_id'), ('by_id_date')
),
verdicts AS (
    SELECT layout, row_key, unnest(map_entries(MAP {
        'key_customer': row_key LIKE 'CU1001#%',
        'key_ach': row_key LIKE '%#ACH',
        'key_march': row_key LIKE '%#2024-03-%',
        'value_high': is_high,
        'value_micro': cell_value BETWEEN '0.00' AND '10.00',
        'col_status': qualifier LIKE 'status%',
        'col_amount': qualifier LIKE 'amount%',
        'col_range': qualifier BETWEEN 'created_at' AND 'updated_at',
        'chain': is_high AND row_key LIKE '%#ACH',
        'union': is_high OR cell_value = 'FAILED',
        'conditional': row_is_high OR qualifier IN ('amount', 'status'),
        'last_hour': written >= '2024-03-31 23:00:00' AND written < '2024-04-01',
        'last_day': written >= '2024-03-31' AND written < '2024-04-01',
        'first_cell': place = 1,
        'skip_first': place > 1,
        'stripped': row_key IS NOT NULL
    }), recursive := true)
    FROM layouts
    LEFT JOIN cells USING (layout)
)
SELECT layout, key AS test_case,
    count(DISTINCT row_key) FILTER (value) AS matched_rows,
    count(*) FILTER (value) AS matched_cells,
    coalesce(list_sort(list(DISTINCT row_key) FILTER (value))[:3], []) AS sample_keys
FROM verdicts
GROUP BY layout, key

SELECT layout, row_key, column_family, qualifier, cell_value, ts_micros,
    list_filter([
        CASE WHEN cell_value = 'FLAGGED_FOR_REVIEW' THEN 'flagged' END,
        CASE WHEN
            (column_family, qualifier) IN (('amount_info', 'value'), ('payment_info', 'amount'))
            AND regexp_full_match(cell_value, '-?[0-9]+([.][0-9]+)?')
            AND try_cast(cell_value AS DOUBLE) >= 50000 THEN 'high_value' END,
        CASE WHEN ts_micros >= epoch_us(TIMESTAMP '2024-03-31 23:00:00') THEN 'recent' END
    ], lambda label: label IS NOT NULL) AS labels
FROM payment_cells
WHERE len(labels) > 0

SELECT request_id, row_key AS transaction_id, column_family, qualifier, cell_value, ts_micros
FROM lookup_requests
JOIN payment_cells ON list_contains(transaction_ids, row_key)
WHERE query_type = 'batch' AND layout = 'by_id'

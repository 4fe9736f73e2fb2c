SELECT row_key, split_part(row_key, '#', 1) AS customer_id,
    max(ts_micros) FILTER (
        column_family = 'payment_header' AND qualifier = 'status' AND cell_value = 'FAILED'
    ) AS failed_micros,
    arg_max(cell_value, ts_micros)
        FILTER (column_family = 'payment_header' AND qualifier = 'status') AS current_status,
    current_status = 'FAILED' AS still_failed,
    arg_max(cell_value, ts_micros)
        FILTER (column_family = 'processing_info' AND qualifier = 'error_code') AS error_code,
    arg_max(cell_value, ts_micros)
        FILTER (column_family = 'processing_info' AND qualifier = 'error_detail') AS error_detail
FROM payment_cells
WHERE layout = 'by_customer' AND ends_with(row_key, '#ACH')
GROUP BY row_key
HAVING failed_micros IS NOT NULL

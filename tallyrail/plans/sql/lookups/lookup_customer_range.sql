WITH keyed AS (
    SELECT *, string_split(row_key, '#') AS pieces FROM payment_cells WHERE layout = 'by_customer'
)
SELECT layout, row_key, column_family, qualifier, cell_value, ts_micros
FROM keyed
WHERE len(pieces) = 3 AND pieces[1] = 'CU1001' AND pieces[3] IN ('ACH', 'WIRE')
    AND pieces[2] BETWEEN '2024-01-02T00:00:00' AND '2024-04-01T00:00:00'

WITH ranges (name, first, after) AS (
    VALUES
        ('last_hour', TIMESTAMP '2024-03-31 23:00:00', TIMESTAMP '2024-04-01'),
        ('last_day', TIMESTAMP '2024-03-31', TIMESTAMP '2024-04-01'),
        ('peak_day', TIMESTAMP '2024-03-15', TIMESTAMP '2024-03-16'),
        ('january', TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-01')
)
SELECT layout, row_key, column_family, qualifier, cell_value, ts_micros,
    list(name ORDER BY name) AS range_names
FROM payment_cells
JOIN ranges ON ts_micros >= epoch_us(first) AND ts_micros < epoch_us(after)
GROUP BY ALL

WITH times AS (SELECT make_timestamp(epoch_us(payment_ts)) AS time FROM payments),
counts AS (
    SELECT poll_time, count(*) AS records
    FROM (
        SELECT time_bucket(INTERVAL 5 SECOND, time) + to_seconds(unnest(range(5, 65, 5)))
            AS poll_time
        FROM times
    )
    GROUP BY poll_time
),
earlier AS (SELECT poll_time + INTERVAL 5 SECOND AS poll_time, records FROM counts)
SELECT poll_time,
    coalesce(counts.records, 0) AS records_last_minute,
    records_last_minute / 60 AS records_per_second,
    coalesce(records_last_minute - earlier.records, 0) AS new_records
FROM counts
FULL JOIN earlier USING (poll_time)

-- uses: deliveries
SELECT
    partition_id, arrived_at::DATE AS enqueued_date,
    count(*) AS message_count,
    count(*) - count(booking_timestamp) AS untimed_count,
    count(*) FILTER (lateness > 180) AS late_count,
    max(lateness) FILTER (lateness > 180) AS max_late_seconds,
    coalesce(sum(total_fare) FILTER (lateness > 180), 0) AS late_fare
FROM (
    SELECT *,
        max(booking_timestamp) OVER (PARTITION BY partition_id ORDER BY position) AS newest,
        (epoch_us(newest) - epoch_us(booking_timestamp)) / 1e6 AS lateness
    FROM deliveries
    WHERE route = 'topic'
)
GROUP BY ALL

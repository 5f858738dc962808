-- uses: rides
SELECT
    pickup_city_id, cancellation_reason_id, cancellation_reason,
    count(*) AS cancelled_count,
    count(*) / min(city_cancelled) AS share_of_cancelled,
    count(*) / min(city_rides) AS share_of_rides,
    coalesce(sum(subtotal), 0) AS lost_fare
FROM (
    SELECT *, count(*) OVER city AS city_rides, count(*) FILTER (ride_status_id = 2) OVER city AS city_cancelled
    FROM rides
    WINDOW city AS (PARTITION BY pickup_city_id)
)
LEFT JOIN (
    SELECT DISTINCT ON (cancellation_reason_id) * FROM map_cancellation_reasons
    ORDER BY landed_at DESC, source_file DESC, file_row DESC
) USING (cancellation_reason_id)
WHERE ride_status_id = 2
GROUP BY ALL

-- uses: deliveries
SELECT
    time_bucket(INTERVAL 5 MINUTE, booking_timestamp) AS window_start, pickup_city_id,
    count(*) AS message_count, count(DISTINCT ride_id) AS ride_count
FROM deliveries
WHERE route = 'topic' AND ride_id IS NOT NULL AND booking_timestamp IS NOT NULL
GROUP BY ALL

-- uses: topic_rides
SELECT
    time_bucket(INTERVAL 15 MINUTE, booking_timestamp) - to_minutes(back) AS window_start, pickup_city_id,
    count(*) AS ride_count, avg(surge_multiplier) AS mean_surge, max(surge_multiplier) AS max_surge,
    count(*) >= 3 AND avg((surge_multiplier >= 1.5)::INTEGER) > 0.5 AS sustained
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM topic_rides)
WHERE booking_timestamp IS NOT NULL AND pickup_city_id IS NOT NULL AND surge_multiplier IS NOT NULL
GROUP BY ALL

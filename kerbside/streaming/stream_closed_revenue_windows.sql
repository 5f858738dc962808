-- uses: topic_rides
SELECT
    window_start, window_start + INTERVAL 5 MINUTE AS window_end, pickup_city_id,
    count(*) AS ride_count,
    count(*) FILTER (ride_status_id = 1) AS completed_count,
    coalesce(sum(total_fare) FILTER (ride_status_id = 1), 0) AS revenue
FROM (
    SELECT *,
        time_bucket(INTERVAL 5 MINUTE, booking_timestamp) AS window_start,
        window_start + INTERVAL 8 MINUTE AS closes_at,
        max(least(booking_timestamp, arrived_at)) OVER (ORDER BY arrival) AS clock,
        max(least(booking_timestamp, arrived_at)) OVER () AS final_clock
    FROM topic_rides
    WHERE booking_timestamp IS NOT NULL
)
WHERE clock < closes_at AND closes_at <= final_clock
GROUP BY ALL

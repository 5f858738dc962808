-- uses: topic_rides
SELECT
    driver_id,
    count(*) AS ride_count,
    coalesce(sum(total_fare) FILTER (ride_status_id = 1), 0) AS revenue,
    first(ride_id ORDER BY from_end) AS last_ride_id,
    max(booking_timestamp) AS last_booked_at,
    first(dropoff_location_id ORDER BY from_end) FILTER (ride_status_id = 1) AS last_location_id,
    coalesce(min(from_end) FILTER (ride_status_id IS DISTINCT FROM 2) - 1, count(*)) AS cancel_streak
FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY booking_timestamp DESC, ride_id DESC) AS from_end
    FROM topic_rides
    WHERE driver_id IS NOT NULL AND booking_timestamp IS NOT NULL
)
GROUP BY driver_id

-- uses: completed_rides
SELECT
    passenger_id, count(*) AS ride_count,
    min(booking_timestamp) AS first_booked_at, max(booking_timestamp) AS last_booked_at,
    (max(last_booked_at::DATE) OVER () - last_booked_at::DATE)::INTEGER AS days_since_last,
    coalesce(sum(total_fare::VARCHAR::DECIMAL(38, 2)), 0) AS spend,
    rank() OVER (ORDER BY spend DESC) AS spend_rank
FROM completed_rides
WHERE passenger_id IS NOT NULL AND booking_timestamp IS NOT NULL
GROUP BY passenger_id

-- uses: completed_rides
SELECT
    pickup_city_id, week_start,
    row_number() OVER (PARTITION BY pickup_city_id, week_start ORDER BY revenue DESC, driver_id)::INTEGER AS place,
    driver_id, revenue, ride_count
FROM (
    SELECT
        pickup_city_id, date_trunc('week', booking_timestamp)::DATE AS week_start, driver_id,
        sum(total_fare::VARCHAR::DECIMAL(38, 2)) AS revenue, count(total_fare) AS ride_count
    FROM completed_rides
    GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL
QUALIFY place <= 10

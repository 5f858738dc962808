-- uses: rides
SELECT
    booking_timestamp::DATE AS booking_date, pickup_city_id,
    count(*) AS ride_count,
    count(*) FILTER (ride_status_id = 1) AS completed_count,
    count(*) FILTER (ride_status_id = 2) AS cancelled_count,
    count(DISTINCT passenger_id) AS passenger_count,
    coalesce(sum(total_fare) FILTER (ride_status_id = 1), 0) AS revenue,
    coalesce(sum(tip_amount) FILTER (ride_status_id = 1), 0) AS tips,
    coalesce(sum(distance_miles) FILTER (ride_status_id = 1), 0) AS miles
FROM rides
GROUP BY ALL

-- uses: rides
SELECT
    pickup_city_id, isodow(booking_timestamp)::INTEGER AS iso_weekday, hour(booking_timestamp)::INTEGER AS hour_of_day,
    count(*) AS ride_count,
    count(*) FILTER (surge_multiplier > 1) AS surged_count,
    count(*) FILTER (ride_status_id = 2) AS cancelled_count,
    avg(surge_multiplier) AS mean_surge,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_city_id) AS share_of_city
FROM rides
WHERE booking_timestamp IS NOT NULL
GROUP BY pickup_city_id, iso_weekday, hour_of_day

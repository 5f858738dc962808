-- uses: completed_rides, city_versions
SELECT
    date_trunc('month', booking_timestamp)::DATE AS booking_month,
    past.region AS region_then, today.region AS region_now,
    count(*) AS ride_count, coalesce(sum(total_fare), 0) AS revenue
FROM completed_rides
ASOF LEFT JOIN city_versions past ON past.city_id = pickup_city_id AND booking_timestamp >= past.valid_from
LEFT JOIN city_versions today ON today.city_id = pickup_city_id AND today.valid_to IS NULL
WHERE booking_timestamp IS NOT NULL
GROUP BY ALL

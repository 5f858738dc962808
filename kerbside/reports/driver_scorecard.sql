-- uses: rides
SELECT
    driver_id,
    count(*) AS ride_count,
    count(*) FILTER (ride_status_id = 1) AS completed_count,
    count(DISTINCT vehicle_id) AS vehicle_count,
    count(*) FILTER (ride_status_id = 2) / count(*) AS cancel_rate,
    coalesce(sum(total_fare) FILTER (ride_status_id = 1), 0) AS revenue,
    coalesce(sum(tip_amount) FILTER (ride_status_id = 1), 0) AS tips,
    count(*) FILTER (ride_status_id = 1 AND rating BETWEEN 1 AND 5) AS rated_count,
    avg(rating) FILTER (ride_status_id = 1 AND rating BETWEEN 1 AND 5) AS mean_rating,
    first(pickup_city_id ORDER BY in_city DESC, pickup_city_id) FILTER (pickup_city_id IS NOT NULL) AS main_city_id
FROM (SELECT *, count(*) OVER (PARTITION BY driver_id, pickup_city_id) AS in_city FROM rides)
WHERE driver_id IS NOT NULL
GROUP BY driver_id

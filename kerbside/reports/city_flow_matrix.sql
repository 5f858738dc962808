-- uses: completed_rides, city_versions
WITH flows AS (
    SELECT pickup_city_id, dropoff_city_id, count(*) AS ride_count, avg(distance_miles) AS mean_miles
    FROM completed_rides
    WHERE pickup_city_id IS NOT NULL AND dropoff_city_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    f.pickup_city_id, f.dropoff_city_id, a.city AS pickup_city, b.city AS dropoff_city, f.ride_count, f.mean_miles,
    f.ride_count / sum(f.ride_count) OVER (PARTITION BY f.pickup_city_id) AS share_of_origin,
    f.ride_count - coalesce(back.ride_count, 0) AS net_rides
FROM flows f
LEFT JOIN flows back ON back.pickup_city_id = f.dropoff_city_id AND back.dropoff_city_id = f.pickup_city_id
LEFT JOIN city_versions a ON a.city_id = f.pickup_city_id AND a.valid_to IS NULL
LEFT JOIN city_versions b ON b.city_id = f.dropoff_city_id AND b.valid_to IS NULL

-- uses: completed_rides, city_versions
SELECT
    ['city', 'state', 'region', 'total'][1 + grouping(region) + grouping(state) + grouping(pickup_city_id)]
        AS rollup_level,
    region, state, pickup_city_id,
    count(*) AS ride_count, count(DISTINCT driver_id) AS driver_count,
    coalesce(sum(total_fare), 0) AS revenue, avg(total_fare) AS mean_fare
FROM completed_rides
LEFT JOIN city_versions ON city_id = pickup_city_id AND valid_to IS NULL
GROUP BY ROLLUP (region, state, pickup_city_id)

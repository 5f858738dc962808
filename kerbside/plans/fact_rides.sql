-- uses: fact_deliveries
SELECT
    ride_id, pickup_city_id, payment_method_id, driver_id, passenger_id, vehicle_id, distance_miles,
    duration_minutes, base_fare, distance_fare, time_fare, surge_multiplier, total_fare, tip_amount, rating,
    base_rate, per_mile, per_minute
FROM fact_deliveries
LEFT JOIN (
    SELECT DISTINCT ON (vehicle_type_id) * FROM map_vehicle_types ORDER BY landed_at, source_file, file_row
) USING (vehicle_type_id)

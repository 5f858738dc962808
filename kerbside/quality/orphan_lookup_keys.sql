-- uses: deliveries
WITH lookup_ids (key_column, key_value, landed_at) AS (
    SELECT 'vehicle_type_id', vehicle_type_id, landed_at FROM map_vehicle_types
    UNION ALL SELECT 'vehicle_make_id', vehicle_make_id, landed_at FROM map_vehicle_makes
    UNION ALL SELECT 'payment_method_id', payment_method_id, landed_at FROM map_payment_methods
    UNION ALL SELECT 'ride_status_id', ride_status_id, landed_at FROM map_ride_statuses
    UNION ALL SELECT 'pickup_city_id', city_id, landed_at FROM map_cities
    UNION ALL SELECT 'dropoff_city_id', city_id, landed_at FROM map_cities
    UNION ALL SELECT 'cancellation_reason_id', cancellation_reason_id, landed_at FROM map_cancellation_reasons
), known AS (
    SELECT key_column, key_value, make_timestamp(epoch_us(min(landed_at))) AS known_since FROM lookup_ids GROUP BY ALL
)
SELECT
    key_column, key_value, known_since,
    count(*) AS orphan_count, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM deliveries UNPIVOT (key_value FOR key_column IN (
    vehicle_type_id, vehicle_make_id, payment_method_id, ride_status_id, pickup_city_id, dropoff_city_id,
    cancellation_reason_id
))
LEFT JOIN known USING (key_column, key_value)
WHERE (known_since <= arrived_at) IS NOT TRUE
GROUP BY ALL

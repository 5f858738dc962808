-- uses: deliveries
SELECT DISTINCT ON (ride_id, pickup_city_id, payment_method_id, driver_id, passenger_id, vehicle_id) *
FROM deliveries
WHERE ride_id IS NOT NULL AND pickup_city_id IS NOT NULL AND payment_method_id IS NOT NULL
    AND driver_id IS NOT NULL AND passenger_id IS NOT NULL AND vehicle_id IS NOT NULL
ORDER BY arrival

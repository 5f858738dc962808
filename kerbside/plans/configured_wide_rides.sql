-- uses: deliveries
SELECT ride_id, total_fare, vehicle_type, per_mile, payment_method, a.city AS pickup_city, b.city AS dropoff_city
FROM deliveries
JOIN map_vehicle_types USING (vehicle_type_id)
LEFT JOIN map_payment_methods USING (payment_method_id)
LEFT JOIN map_cities a ON a.city_id = pickup_city_id
LEFT JOIN map_cities b ON b.city_id = dropoff_city_id
WHERE per_mile >= 1.5 AND (is_card OR requires_auth IS NULL)

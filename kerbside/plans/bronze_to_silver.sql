-- uses: stage_rides
SELECT
    stage_rides.*, vehicle_make, vehicle_type, description, base_rate, per_mile, per_minute, ride_status,
    payment_method, is_card, requires_auth, city AS pickup_city, state, region, updated_at AS city_updated_at,
    cancellation_reason
FROM stage_rides
LEFT JOIN map_vehicle_makes USING (vehicle_make_id)
LEFT JOIN map_vehicle_types USING (vehicle_type_id)
LEFT JOIN map_ride_statuses USING (ride_status_id)
LEFT JOIN map_payment_methods USING (payment_method_id)
LEFT JOIN map_cities ON city_id = pickup_city_id
LEFT JOIN map_cancellation_reasons USING (cancellation_reason_id)

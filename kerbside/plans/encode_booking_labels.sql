-- uses: publish_ride_bookings
SELECT
    ride_id, vehicle_type_id, vehicle_make_id, payment_method_id, ride_status_id, pickup_city_id, dropoff_city_id,
    cancellation_reason_id,
    7 - list_count([
        vehicle_type_id, vehicle_make_id, payment_method_id, ride_status_id, pickup_city_id, dropoff_city_id,
        cancellation_reason_id
    ])::INTEGER AS unknown_labels
FROM publish_ride_bookings

WITH derived AS (
    SELECT
        b.* REPLACE (
            replace(pickup_address, chr(10), ', ') AS pickup_address,
            replace(dropoff_address, chr(10), ', ') AS dropoff_address,
            upper(vehicle_model[1]) || lower(vehicle_model[2:]) AS vehicle_model
        ),
        (SELECT l.vehicle_type_id FROM map_vehicle_types l
            WHERE l.vehicle_type IS NOT DISTINCT FROM b.vehicle_type
            ORDER BY landed_at DESC, source_file DESC, file_row DESC LIMIT 1) AS vehicle_type_id,
        (SELECT l.vehicle_make_id FROM map_vehicle_makes l
            WHERE l.vehicle_make IS NOT DISTINCT FROM b.vehicle_make
            ORDER BY landed_at DESC, source_file DESC, file_row DESC LIMIT 1) AS vehicle_make_id,
        (SELECT l.payment_method_id FROM map_payment_methods l
            WHERE l.payment_method IS NOT DISTINCT FROM b.payment_method
            ORDER BY landed_at DESC, source_file DESC, file_row DESC LIMIT 1) AS payment_method_id,
        (SELECT l.ride_status_id FROM map_ride_statuses l
            WHERE l.ride_status IS NOT DISTINCT FROM b.ride_status
            ORDER BY landed_at DESC, source_file DESC, file_row DESC LIMIT 1) AS ride_status_id,
        (SELECT l.city_id FROM map_cities l
            WHERE l.city IS NOT DISTINCT FROM b.pickup_city
            ORDER BY landed_at DESC, source_file DESC, file_row DESC LIMIT 1) AS pickup_city_id,
        (SELECT l.city_id FROM map_cities l
            WHERE l.city IS NOT DISTINCT FROM b.dropoff_city
            ORDER BY landed_at DESC, source_file DESC, file_row DESC LIMIT 1) AS dropoff_city_id,
        (SELECT l.cancellation_reason_id FROM map_cancellation_reasons l
            WHERE l.cancellation_reason IS NOT DISTINCT FROM b.cancellation_reason
            ORDER BY landed_at DESC, source_file DESC, file_row DESC LIMIT 1) AS cancellation_reason_id,
        list_transform([-lead_minutes, 0, duration_minutes], lambda shift: replace(
            strftime(make_timestamp(epoch_us(pickup_time) + shift * 60000000), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''
        )) AS times,
        round(distance_miles::VARCHAR::DECIMAL(20, 10) * 1.75, 2) AS by_distance,
        duration_minutes * 0.35 AS by_time,
        round((2.50 + by_distance + by_time) * surge_multiplier::VARCHAR::DECIMAL(14, 10), 2) AS surged,
        round(surged + tip_amount::VARCHAR::DECIMAL(20, 10), 2) AS tipped
    FROM ride_bookings b
)
SELECT
    ride_id, confirmation_number, passenger_id, driver_id, vehicle_id, pickup_location_id, dropoff_location_id,
    vehicle_type_id, vehicle_make_id, payment_method_id, ride_status_id, pickup_city_id, dropoff_city_id,
    cancellation_reason_id, passenger_name, passenger_email, passenger_phone, driver_name, driver_rating,
    driver_phone, driver_license, vehicle_model, vehicle_color, license_plate, pickup_address, pickup_latitude,
    pickup_longitude, dropoff_address, dropoff_latitude, dropoff_longitude, distance_miles, duration_minutes,
    times[1] AS booking_timestamp, times[2] AS pickup_timestamp, times[3] AS dropoff_timestamp,
    2.5::DOUBLE AS base_fare, by_distance::DOUBLE AS distance_fare, by_time::DOUBLE AS time_fare, surge_multiplier,
    surged::DOUBLE AS subtotal, tip_amount, tipped::DOUBLE AS total_fare, rating
FROM derived

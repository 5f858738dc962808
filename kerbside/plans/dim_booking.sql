-- uses: deliveries
SELECT DISTINCT ON (ride_id)
    ride_id, confirmation_number, dropoff_location_id, ride_status_id, dropoff_city_id, cancellation_reason_id,
    dropoff_address, dropoff_latitude, dropoff_longitude, booking_timestamp, dropoff_timestamp, pickup_address,
    pickup_latitude, pickup_longitude, pickup_location_id
FROM deliveries
WHERE ride_id IS NOT NULL
ORDER BY arrival

-- uses: publish_ride_bookings
SELECT ride_id, pickup_address, dropoff_address, vehicle_model FROM publish_ride_bookings

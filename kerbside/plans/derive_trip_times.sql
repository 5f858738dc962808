-- uses: publish_ride_bookings
SELECT ride_id, booking_timestamp, pickup_timestamp, dropoff_timestamp FROM publish_ride_bookings

-- uses: publish_ride_bookings
SELECT ride_id, base_fare, distance_fare, time_fare, subtotal, total_fare FROM publish_ride_bookings

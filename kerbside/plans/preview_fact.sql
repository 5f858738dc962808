-- uses: fact_rides
SELECT * FROM fact_rides ORDER BY ride_id, pickup_city_id, payment_method_id, driver_id, passenger_id, vehicle_id
LIMIT 5

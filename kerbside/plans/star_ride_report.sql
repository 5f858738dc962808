-- uses: fact_rides, dim_passenger, dim_driver, dim_vehicle, dim_payment, dim_booking, dim_location
SELECT
    ride_id, pickup_city_id, payment_method_id, driver_id, passenger_id, vehicle_id, total_fare, tip_amount,
    passenger_name, driver_name, vehicle_make, vehicle_type, payment_method, booking_timestamp, ride_status_id,
    pickup_city, region
FROM fact_rides
LEFT JOIN dim_passenger USING (passenger_id)
LEFT JOIN dim_driver USING (driver_id)
LEFT JOIN dim_vehicle USING (vehicle_id)
LEFT JOIN dim_payment USING (payment_method_id)
LEFT JOIN dim_booking USING (ride_id)
LEFT JOIN (SELECT * FROM dim_location WHERE valid_to IS NULL) USING (pickup_city_id)

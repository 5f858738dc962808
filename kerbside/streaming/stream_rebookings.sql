-- uses: topic_rides
SELECT
    a.ride_id AS cancelled_ride_id, b.ride_id AS rebooked_ride_id, a.passenger_id,
    (epoch_us(b.booking_timestamp) - epoch_us(a.booking_timestamp)) / 1e6 AS seconds_later
FROM topic_rides a
LEFT JOIN topic_rides b
    ON b.passenger_id = a.passenger_id AND b.pickup_location_id = a.pickup_location_id
    AND b.booking_timestamp > a.booking_timestamp AND b.booking_timestamp <= a.booking_timestamp + INTERVAL 15 MINUTE
WHERE a.ride_status_id = 2
    AND a.passenger_id IS NOT NULL AND a.pickup_location_id IS NOT NULL AND a.booking_timestamp IS NOT NULL

-- uses: trips
SELECT
    driver_id, a.ride_id AS ride_id_a, b.ride_id AS ride_id_b,
    (epoch_us(least(a.dropped_off_at, b.dropped_off_at)) - epoch_us(greatest(a.picked_up_at, b.picked_up_at))) / 1e6
        AS overlap_seconds,
    a.vehicle_id = b.vehicle_id AS same_vehicle
FROM trips a JOIN trips b USING (driver_id)
WHERE a.ride_id < b.ride_id AND overlap_seconds > 0

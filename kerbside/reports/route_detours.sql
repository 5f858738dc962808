-- uses: completed_rides
SELECT
    ride_id, driver_id, distance_miles,
    2 * 3958.8 * asin(sqrt(least(1,
        sin(radians(dropoff_latitude - pickup_latitude) / 2) ** 2
        + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
            * sin(radians(dropoff_longitude - pickup_longitude) / 2) ** 2
    ))) AS direct_miles,
    distance_miles / direct_miles AS detour_ratio
FROM completed_rides
WHERE abs(COLUMNS('latitude')) <= 90 AND direct_miles >= 1 AND detour_ratio > 2
    AND abs(pickup_longitude) <= 180 AND (pickup_latitude != 0 OR pickup_longitude != 0)
    AND abs(dropoff_longitude) <= 180 AND (dropoff_latitude != 0 OR dropoff_longitude != 0)

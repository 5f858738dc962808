-- uses: deliveries
WITH verdicts AS (
    SELECT
        route, arrival,
        distance_miles BETWEEN 0.5 AND 50 AS distance_miles,
        duration_minutes BETWEEN 5 AND 120 AS duration_minutes,
        surge_multiplier BETWEEN 1 AND 2.5 AS surge_multiplier,
        tip_amount BETWEEN 0 AND 20 AS tip_amount,
        rating BETWEEN 1 AND 5 AS rating,
        driver_rating BETWEEN 4 AND 5 AS driver_rating,
        (abs(pickup_latitude) > 90)::INTEGER + (abs(dropoff_latitude) > 90)::INTEGER
            + (abs(pickup_longitude) > 180)::INTEGER + (abs(dropoff_longitude) > 180)::INTEGER = 0 AS coordinates,
        epoch_us(picked_up_at) - epoch_us(booking_timestamp) BETWEEN 60000000 AND 600000000 AS lead_time,
        epoch_us(dropped_off_at) - epoch_us(picked_up_at) = d.duration_minutes::HUGEINT * 60000000 AS trip_time
    FROM (VALUES ('backfill'), ('topic')) routes (route)
    LEFT JOIN deliveries d USING (route)
)
SELECT
    route, rule_name,
    count(*) FILTER (passed) AS passed_count,
    count(*) FILTER (NOT passed) AS failed_count,
    count(arrival) - count(passed) AS unknown_count
FROM verdicts UNPIVOT INCLUDE NULLS (passed FOR rule_name IN (COLUMNS(* EXCLUDE (route, arrival))))
GROUP BY ALL

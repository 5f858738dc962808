-- uses: rides
WITH exact AS (
    SELECT
        ride_id, duration_minutes,
        COLUMNS('_fare|distance_miles|surge_multiplier|subtotal|tip_amount')::VARCHAR::DECIMAL(19, 9)
    FROM rides
), checks (ride_id, fare_column, stated, expected) AS (
    SELECT ride_id, 'distance_fare', distance_fare, round(distance_miles * 1.75, 2) FROM exact
    UNION ALL
    SELECT ride_id, 'time_fare', time_fare, duration_minutes * 0.35 FROM exact
    UNION ALL
    SELECT ride_id, 'subtotal', subtotal, round((base_fare + distance_fare + time_fare) * surge_multiplier, 2)
    FROM exact
    UNION ALL
    SELECT ride_id, 'total_fare', total_fare, round(subtotal + tip_amount, 2) FROM exact
)
SELECT ride_id, fare_column, stated::DOUBLE AS stated_amount, expected::DOUBLE AS expected_amount
FROM checks
WHERE abs(stated - expected) > 0.01

-- uses: completed_rides
WITH exact AS (
    SELECT
        vehicle_type_id, duration_minutes,
        COLUMNS('base_rate|per_m|distance_miles|surge_multiplier|subtotal')::VARCHAR::DECIMAL(19, 9)
    FROM completed_rides r
    LEFT JOIN LATERAL (
        SELECT base_rate, per_mile, per_minute FROM map_vehicle_types l
        WHERE l.vehicle_type_id = r.vehicle_type_id AND epoch_us(l.landed_at) <= epoch_us(r.booking_timestamp)
        ORDER BY l.landed_at DESC, l.source_file DESC, l.file_row DESC LIMIT 1
    ) ON true
), priced AS (
    SELECT
        vehicle_type_id, round(subtotal, 2) AS stated,
        base_rate + round(distance_miles * per_mile, 2) + round(duration_minutes * per_minute, 2) AS unsurged,
        round(unsurged * surge_multiplier, 2) AS price,
        price - stated AS difference
    FROM exact
)
SELECT
    vehicle_type_id, count(difference) AS priced_count, count(*) - count(difference) AS unpriced_count,
    coalesce(sum(stated) FILTER (difference IS NOT NULL), 0) AS charged,
    coalesce(sum(price) FILTER (difference IS NOT NULL), 0) AS repriced,
    coalesce(sum(difference), 0) AS gap
FROM priced
GROUP BY vehicle_type_id

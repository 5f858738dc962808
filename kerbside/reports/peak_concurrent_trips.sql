-- uses: trips
WITH instants AS (
    SELECT DISTINCT
        pickup_city_id,
        greatest(picked_up_at, unnest(range(date_trunc('day', picked_up_at), dropped_off_at, INTERVAL 1 DAY)))
            AS instant
    FROM trips
)
SELECT pickup_city_id, instant::DATE AS trip_date, count(*) AS peak_trips, instant AS peak_at
FROM instants JOIN trips USING (pickup_city_id)
WHERE picked_up_at <= instant AND instant < dropped_off_at
GROUP BY pickup_city_id, instant
QUALIFY row_number() OVER (PARTITION BY pickup_city_id, trip_date ORDER BY peak_trips DESC, instant) = 1

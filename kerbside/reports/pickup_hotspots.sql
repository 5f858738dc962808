-- uses: rides
WITH cells AS (
    SELECT
        pickup_city_id,
        floor(pickup_latitude * 100)::INTEGER AS cell_y, floor(pickup_longitude * 100)::INTEGER AS cell_x,
        count(*) AS ride_count
    FROM rides
    WHERE abs(pickup_latitude) <= 90 AND abs(pickup_longitude) <= 180
        AND (pickup_latitude != 0 OR pickup_longitude != 0)
    GROUP BY ALL
), areas AS (
    SELECT pickup_city_id, a.cell_y, a.cell_x, a.ride_count, sum(b.ride_count)::BIGINT AS area_count
    FROM cells a JOIN cells b USING (pickup_city_id)
    WHERE abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
    GROUP BY ALL
)
SELECT pickup_city_id, row_number() OVER busiest::INTEGER AS place, cell_y, cell_x, ride_count, area_count
FROM areas
WINDOW busiest AS (PARTITION BY pickup_city_id ORDER BY area_count DESC, ride_count DESC, cell_y, cell_x)
QUALIFY place <= 20

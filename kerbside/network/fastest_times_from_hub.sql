-- uses: completed_rides
WITH RECURSIVE legs AS (
    SELECT pickup_location_id AS origin, dropoff_location_id AS destination, duration_minutes
    FROM completed_rides
    WHERE origin != destination AND duration_minutes BETWEEN 5 AND 120
), ways (location_id, way) USING KEY (location_id) AS (
    (SELECT origin, [0, 0]::BIGINT[] FROM legs GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1)
    UNION ALL
    SELECT destination, min([newest.way[1] + duration_minutes, newest.way[2] + 1]) AS offer
    FROM ways newest
    JOIN legs ON origin = newest.location_id
    LEFT JOIN recurring.ways known ON known.location_id = destination
    GROUP BY destination, known.way
    HAVING known.way IS NULL OR offer < known.way
)
SELECT location_id, way[1] AS total_minutes, way[2]::INTEGER AS leg_count FROM ways

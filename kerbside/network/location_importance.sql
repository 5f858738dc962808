-- uses: completed_rides
WITH RECURSIVE links AS (
    SELECT pickup_location_id AS origin, dropoff_location_id AS destination
    FROM completed_rides
    WHERE origin IS NOT NULL AND destination IS NOT NULL
), places AS (
    SELECT
        location_id, count(*) FILTER (leaves) AS pickup_count, count(*) FILTER (NOT leaves) AS dropoff_count,
        count(*) OVER () AS n
    FROM (SELECT unnest([origin, destination]) AS location_id, unnest([true, false]) AS leaves FROM links)
    GROUP BY location_id
), scores AS (
    SELECT 0 AS iteration, *, 1 / n AS score FROM places
    UNION ALL
    SELECT
        iteration + 1, location_id, pickup_count, dropoff_count, n,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(pickup_count = 0, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT destination, sum(score / pickup_count) AS received
        FROM links JOIN scores ON location_id = origin
        GROUP BY destination
    ) ON destination = location_id
    WHERE iteration < 20
)
SELECT location_id, score, pickup_count, dropoff_count FROM scores WHERE iteration = 20

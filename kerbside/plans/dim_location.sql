-- uses: deliveries, city_versions
SELECT
    city_id AS pickup_city_id, city AS pickup_city, updated_at AS city_updated_at, region, state, valid_from, valid_to
FROM city_versions
WHERE city_id IN (SELECT pickup_city_id FROM deliveries)

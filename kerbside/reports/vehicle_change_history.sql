-- uses: deliveries
WITH observations AS (
    SELECT DISTINCT ON (vehicle_id, booking_timestamp) *, (license_plate, vehicle_color, vehicle_type_id) AS state
    FROM deliveries
    WHERE vehicle_id IS NOT NULL AND booking_timestamp IS NOT NULL
    ORDER BY arrival
), marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY vehicle_id ORDER BY booking_timestamp) AS changed
    FROM observations
), numbered AS (
    SELECT *, sum(changed::INTEGER) OVER (PARTITION BY vehicle_id ORDER BY booking_timestamp)::INTEGER AS version_number
    FROM marked
)
SELECT
    vehicle_id, version_number, license_plate, vehicle_color, vehicle_type_id,
    min(booking_timestamp) AS valid_from,
    lead(min(booking_timestamp)) OVER (PARTITION BY vehicle_id ORDER BY version_number) AS valid_to,
    count(*) AS observation_count
FROM numbered
GROUP BY vehicle_id, version_number, license_plate, vehicle_color, vehicle_type_id

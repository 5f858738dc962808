-- uses: deliveries
SELECT
    driver_id, driver_name, driver_rating, driver_phone, driver_license, booking_timestamp AS valid_from,
    lead(booking_timestamp) OVER (PARTITION BY driver_id ORDER BY booking_timestamp) AS valid_to
FROM (SELECT DISTINCT ON (driver_id, booking_timestamp) * FROM deliveries ORDER BY arrival)
WHERE driver_id IS NOT NULL AND booking_timestamp IS NOT NULL

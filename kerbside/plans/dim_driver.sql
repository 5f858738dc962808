-- uses: deliveries
SELECT DISTINCT ON (driver_id)
    driver_id, driver_name, driver_rating, driver_phone, driver_license
FROM deliveries
WHERE driver_id IS NOT NULL
ORDER BY arrival

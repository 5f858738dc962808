-- uses: deliveries
SELECT DISTINCT ON (passenger_id)
    passenger_id, passenger_name, passenger_email, passenger_phone
FROM deliveries
WHERE passenger_id IS NOT NULL
ORDER BY arrival

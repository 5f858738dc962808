-- uses: deliveries
SELECT passenger_id, passenger_name, passenger_email, passenger_phone, booking_timestamp AS changed_at
FROM deliveries
WHERE passenger_id IS NOT NULL AND booking_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY booking_timestamp DESC, arrival) = 1

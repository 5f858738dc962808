-- uses: deliveries
SELECT DISTINCT ON (ride_id)
    ride_id, partition_id, position AS message_offset, arrived_at AS enqueued_at, booking_timestamp, passenger_id,
    total_fare
FROM deliveries
WHERE route = 'topic'
ORDER BY arrival

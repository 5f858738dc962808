-- uses: deliveries
SELECT
    partition_id, position AS message_offset, ride_id,
    city AS pickup_city, region, vehicle_type, per_mile, payment_method
FROM deliveries d
LEFT JOIN LATERAL (
    SELECT city, region FROM map_cities l
    WHERE l.city_id = d.pickup_city_id AND epoch_us(l.landed_at) <= epoch_us(d.arrived_at)
    ORDER BY l.landed_at DESC, l.source_file DESC, l.file_row DESC LIMIT 1
) ON true
LEFT JOIN LATERAL (
    SELECT vehicle_type, per_mile FROM map_vehicle_types l
    WHERE l.vehicle_type_id = d.vehicle_type_id AND epoch_us(l.landed_at) <= epoch_us(d.arrived_at)
    ORDER BY l.landed_at DESC, l.source_file DESC, l.file_row DESC LIMIT 1
) ON true
LEFT JOIN LATERAL (
    SELECT payment_method FROM map_payment_methods l
    WHERE l.payment_method_id = d.payment_method_id AND epoch_us(l.landed_at) <= epoch_us(d.arrived_at)
    ORDER BY l.landed_at DESC, l.source_file DESC, l.file_row DESC LIMIT 1
) ON true
WHERE route = 'topic'

-- uses: deliveries
SELECT * EXCLUDE (arrived_at, route, source_file, partition_id, position, picked_up_at, dropped_off_at, arrival)
FROM deliveries

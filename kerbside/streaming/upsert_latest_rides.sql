-- uses: deliveries
SELECT * EXCLUDE (route, source_file, partition_id, position, picked_up_at, dropped_off_at, arrival)
FROM deliveries
WHERE ride_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY arrived_at DESC, arrival) = 1

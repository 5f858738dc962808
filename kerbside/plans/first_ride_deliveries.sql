-- uses: rides
SELECT * EXCLUDE (arrived_at, route, n, source_file, partition_id, position, picked_up_at, dropped_off_at, arrival),
    route, arrived_at, n AS delivery_count
FROM rides
JOIN (SELECT ride_id, count(*) AS n FROM deliveries GROUP BY ride_id) USING (ride_id)

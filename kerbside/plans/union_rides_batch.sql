-- uses: deliveries
SELECT s.* EXCLUDE (arrived_at, route, source_file, partition_id, position)
    REPLACE (d.booking_timestamp AS booking_timestamp)
FROM sent_rides s
JOIN deliveries d ON d.position = s.position
    AND d.source_file IS NOT DISTINCT FROM s.source_file AND d.partition_id IS NOT DISTINCT FROM s.partition_id

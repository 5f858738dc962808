-- uses: deliveries
SELECT DISTINCT driver_id, vehicle_id
FROM deliveries
WHERE route = 'topic' AND driver_id IS NOT NULL AND vehicle_id IS NOT NULL

-- uses: deliveries
SELECT * FROM deliveries
WHERE arrival IN (SELECT min(arrival) FROM deliveries WHERE ride_id IS NOT NULL GROUP BY ride_id)

-- uses: deliveries
SELECT DISTINCT ON (ride_id) * FROM deliveries WHERE route = 'topic' AND ride_id IS NOT NULL ORDER BY ride_id, arrival

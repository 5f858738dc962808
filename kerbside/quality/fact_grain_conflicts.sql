-- uses: rides, fact_deliveries
SELECT
    ride_id, CASE count(f.arrival) WHEN 0 THEN 'lost' ELSE 'multiplied' END AS problem, count(f.arrival) AS fact_rows,
    r.total_fare AS first_fare, coalesce(sum(f.total_fare), 0) AS fact_fare
FROM rides r
LEFT JOIN fact_deliveries f USING (ride_id)
GROUP BY ride_id, r.total_fare
HAVING fact_rows != 1

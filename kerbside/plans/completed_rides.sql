-- uses: rides
SELECT * FROM rides WHERE ride_status_id = 1

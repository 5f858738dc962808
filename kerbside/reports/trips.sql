-- uses: completed_rides
SELECT * FROM completed_rides WHERE picked_up_at < dropped_off_at

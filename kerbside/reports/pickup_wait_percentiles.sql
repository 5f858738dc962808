-- uses: completed_rides
SELECT
    pickup_city_id, week_start, len(waits) AS ride_count,
    waits[(ride_count * 50 + 99) // 100] AS p50_seconds,
    waits[(ride_count * 90 + 99) // 100] AS p90_seconds,
    waits[(ride_count * 99 + 99) // 100] AS p99_seconds,
    list_avg(waits) AS mean_seconds
FROM (
    SELECT
        pickup_city_id, date_trunc('week', booking_timestamp)::DATE AS week_start,
        list_sort(list((epoch_us(picked_up_at) - epoch_us(booking_timestamp)) / 1e6)) AS waits
    FROM completed_rides
    WHERE picked_up_at >= booking_timestamp
    GROUP BY ALL
)

-- uses: deliveries
WITH bookings AS (
    SELECT passenger_id, booking_timestamp, count(DISTINCT ride_id) AS n
    FROM deliveries
    WHERE route = 'topic' AND passenger_id IS NOT NULL AND ride_id IS NOT NULL AND booking_timestamp IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, booking_timestamp - INTERVAL 30 MINUTE
        > lag(booking_timestamp) OVER (PARTITION BY passenger_id ORDER BY booking_timestamp) AS opens
    FROM bookings
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY passenger_id ORDER BY booking_timestamp) AS number FROM marked
)
SELECT
    passenger_id, min(booking_timestamp) AS first_booked_at, max(booking_timestamp) AS last_booked_at,
    sum(n)::BIGINT AS booking_count
FROM numbered
GROUP BY passenger_id, number

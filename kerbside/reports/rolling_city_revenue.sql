-- uses: completed_rides
WITH daily AS (
    SELECT pickup_city_id, booking_timestamp::DATE AS day, coalesce(sum(total_fare), 0) AS fares
    FROM completed_rides
    WHERE pickup_city_id IS NOT NULL AND booking_timestamp IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT pickup_city_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS booking_date
    FROM daily
    GROUP BY pickup_city_id
), summed AS (
    SELECT
        pickup_city_id, booking_date,
        coalesce(sum(fares) FILTER (day = booking_date), 0) AS revenue,
        coalesce(sum(fares) FILTER (booking_date - day BETWEEN 0 AND 6), 0) AS revenue_7d,
        sum(fares) FILTER (day <= booking_date) AS revenue_to_date,
        sum(fares) FILTER (booking_date - day BETWEEN 7 AND 13) AS week_before
    FROM calendar JOIN daily USING (pickup_city_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (week_before), CASE WHEN week_before >= 0.005 THEN revenue_7d / week_before END AS weekly_ratio
FROM summed

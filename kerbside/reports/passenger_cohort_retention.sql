-- uses: completed_rides
WITH weeks AS (
    SELECT
        passenger_id, date_trunc('week', booking_timestamp)::DATE AS monday,
        min(monday) OVER (PARTITION BY passenger_id) AS cohort_week
    FROM completed_rides
    WHERE passenger_id IS NOT NULL AND booking_timestamp IS NOT NULL
)
SELECT
    cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_since,
    count(DISTINCT passenger_id) AS active_count, cohort_size, active_count / cohort_size AS retention
FROM weeks
JOIN (SELECT cohort_week, count(DISTINCT passenger_id) AS cohort_size FROM weeks GROUP BY ALL) USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size

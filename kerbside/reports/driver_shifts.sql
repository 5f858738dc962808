-- uses: trips
WITH levels AS (
    SELECT
        driver_id, instant, count(*) FILTER (step = 1) AS started,
        sum(sum(step)) OVER in_order AS under_way,
        under_way - sum(step) = 0 AND instant - INTERVAL 2 HOUR > lag(instant) OVER in_order AS opens,
        epoch_us(lead(instant) OVER in_order) - epoch_us(instant) AS lasts
    FROM (SELECT driver_id, unnest([picked_up_at, dropped_off_at]) AS instant, unnest([1, -1]) AS step FROM trips)
    WHERE driver_id IS NOT NULL
    GROUP BY driver_id, instant
    WINDOW in_order AS (PARTITION BY driver_id ORDER BY instant)
)
SELECT
    driver_id, min(instant) AS shift_start, max(instant) AS shift_end, sum(started)::BIGINT AS trip_count,
    sum(lasts) FILTER (under_way > 0) / 1e6 AS busy_seconds,
    busy_seconds * 1e6 / (epoch_us(shift_end) - epoch_us(shift_start)) AS busy_share
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY driver_id ORDER BY instant) AS shift FROM levels)
GROUP BY driver_id, shift

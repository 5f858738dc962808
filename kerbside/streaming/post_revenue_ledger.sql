-- uses: deliveries
WITH stated AS (
    SELECT
        ride_id, arrival, arrived_at AS posted_at, CASE WHEN ride_status_id = 1 THEN total_fare END AS fare,
        CASE WHEN fare IS NOT NULL THEN payment_method_id END AS method
    FROM deliveries
    WHERE ride_id IS NOT NULL
), changed AS (
    SELECT *, row_number() OVER ride AS delivery_number, lag(fare) OVER ride AS old_fare, lag(method) OVER ride AS old_method
    FROM stated
    WINDOW ride AS (PARTITION BY ride_id ORDER BY arrival)
    QUALIFY fare IS DISTINCT FROM old_fare OR method IS DISTINCT FROM old_method
)
SELECT ride_id, delivery_number, 'reversal' AS entry_type, posted_at, old_method AS payment_method_id, -old_fare AS amount
FROM changed WHERE old_fare IS NOT NULL
UNION ALL
SELECT ride_id, delivery_number, 'charge', posted_at, method, fare FROM changed WHERE fare IS NOT NULL

-- uses: deliveries
SELECT
    copies, count(*) AS delivery_count, sum(copies - 1)::BIGINT AS extra_rows,
    coalesce(sum(total_fare * (copies - 1)), 0) AS extra_fare
FROM (
    SELECT total_fare,
        greatest(1, (SELECT count(*) FROM map_vehicle_types l WHERE l.vehicle_type_id = d.vehicle_type_id))
        * greatest(1, (SELECT count(*) FROM map_vehicle_makes l WHERE l.vehicle_make_id = d.vehicle_make_id))
        * greatest(1, (SELECT count(*) FROM map_payment_methods l WHERE l.payment_method_id = d.payment_method_id))
        * greatest(1, (SELECT count(*) FROM map_ride_statuses l WHERE l.ride_status_id = d.ride_status_id))
        * greatest(1, (SELECT count(*) FROM map_cities l WHERE l.city_id = d.pickup_city_id))
        * greatest(1, (SELECT count(*) FROM map_cancellation_reasons l
            WHERE l.cancellation_reason_id = d.cancellation_reason_id)) AS copies
    FROM deliveries d
)
GROUP BY copies

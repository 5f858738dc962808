-- uses: completed_rides
SELECT
    ['both', 'payment', 'vehicle', 'none'][1 + grouping(payment_method_id, vehicle_type_id)] AS grouped_by,
    payment_method_id, vehicle_type_id,
    count(*) AS ride_count,
    count(*) FILTER (tip_amount > 0) AS tipped_count,
    coalesce(sum(total_fare), 0) AS revenue,
    sum(tip_amount) FILTER (subtotal > 0) / sum(subtotal) FILTER (subtotal > 0 AND tip_amount IS NOT NULL) AS tip_rate
FROM completed_rides
GROUP BY CUBE (payment_method_id, vehicle_type_id)

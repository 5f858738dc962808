-- uses: deliveries
WITH cells AS (
    SELECT
        'dim_' || replace(split_part(column_name, '_', 1), 'license', 'vehicle') AS table_name,
        CASE table_name WHEN 'dim_passenger' THEN passenger_id WHEN 'dim_driver' THEN driver_id ELSE vehicle_id END
            AS entity_id,
        column_name, cell, arrival, arrived_at
    FROM deliveries UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        passenger_name, passenger_email, passenger_phone, driver_name, driver_phone, driver_license,
        vehicle_model, vehicle_color, license_plate
    ))
)
SELECT
    table_name, entity_id, column_name,
    first(cell ORDER BY arrival) AS stored_value,
    last(cell ORDER BY arrival) AS latest_value,
    max(arrived_at) AS latest_arrived_at
FROM cells
WHERE entity_id IS NOT NULL
GROUP BY ALL
HAVING stored_value IS DISTINCT FROM latest_value

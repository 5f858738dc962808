-- uses: deliveries
SELECT
    vehicle_id, vehicle_make_id, vehicle_type_id, vehicle_model, vehicle_color, license_plate,
    vehicle_make, vehicle_type
FROM (SELECT DISTINCT ON (vehicle_id) * FROM deliveries WHERE vehicle_id IS NOT NULL ORDER BY arrival)
LEFT JOIN (
    SELECT DISTINCT ON (vehicle_make_id) * FROM map_vehicle_makes ORDER BY landed_at, source_file, file_row
) USING (vehicle_make_id)
LEFT JOIN (
    SELECT DISTINCT ON (vehicle_type_id) * FROM map_vehicle_types ORDER BY landed_at, source_file, file_row
) USING (vehicle_type_id)

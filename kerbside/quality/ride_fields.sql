SELECT column_name AS field_name, column_type FROM (DESCRIBE bulk_rides)
WHERE column_name NOT IN ('source_file', 'file_row', 'landed_at')

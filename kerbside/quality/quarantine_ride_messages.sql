-- uses: deliveries, payload_fields, ride_fields
WITH mistyped AS (
    SELECT DISTINCT partition_id, message_offset, true AS is_mistyped
    FROM payload_fields JOIN ride_fields USING (field_name)
    WHERE value_type NOT IN ('NULL', column_type) AND NOT (value_type LIKE '%BIGINT' AND column_type != 'VARCHAR')
)
SELECT
    partition_id, message_offset,
    CASE
        WHEN coalesce(payload, '') = '' THEN 'empty'
        WHEN object IS NULL THEN 'not_an_object'
        WHEN is_mistyped THEN 'wrong_type'
        WHEN ride_id IS NULL THEN 'no_ride_id'
        WHEN booking_timestamp IS NULL THEN 'bad_booking_time'
    END AS reason,
    ride_id, payload
FROM payloads
JOIN (SELECT *, position AS message_offset FROM deliveries) USING (partition_id, message_offset)
LEFT JOIN mistyped USING (partition_id, message_offset)
WHERE reason IS NOT NULL

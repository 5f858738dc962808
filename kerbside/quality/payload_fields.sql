-- uses: payloads
SELECT partition_id, message_offset, enqueued_at, field_name, json_type(object, '/' || field_name) AS value_type
FROM (SELECT *, unnest(json_keys(object)) AS field_name FROM payloads)

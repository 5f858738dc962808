-- uses: payloads
SELECT partition_id, message_offset, enqueued_at, payload
FROM payloads
QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY message_offset DESC) <= 3

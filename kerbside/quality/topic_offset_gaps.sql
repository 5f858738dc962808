-- uses: payloads
SELECT
    partition_id,
    lag(message_offset) OVER in_order + 1 AS first_missing,
    message_offset - 1 AS last_missing,
    message_offset - first_missing AS missing_count,
    lag(enqueued_at) OVER in_order AS enqueued_before,
    enqueued_at AS enqueued_after
FROM payloads
WINDOW in_order AS (PARTITION BY partition_id ORDER BY message_offset)
QUALIFY missing_count > 0

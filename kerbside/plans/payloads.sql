-- Each message with its payload as text and, if that is one JSON object, as JSON.
SELECT *, CASE WHEN json_valid(payload) THEN CASE json_type(payload) WHEN 'OBJECT' THEN payload::JSON END END AS object
FROM (
    SELECT * REPLACE (make_timestamp(epoch_us(enqueued_at)) AS enqueued_at), decode(message_value) AS payload
    FROM ride_messages
)

-- uses: payload_fields, ride_fields
SELECT
    field_name,
    CASE
        WHEN value_type = 'VARCHAR' THEN 'string'
        WHEN value_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(value_type)
    END AS json_kind,
    field_name IN (SELECT field_name FROM ride_fields) AS in_schema,
    count(*) AS message_count, min(enqueued_at) AS first_seen_at, max(enqueued_at) AS last_seen_at
FROM (
    SELECT enqueued_at, field_name, value_type FROM payload_fields
    UNION ALL
    SELECT enqueued_at, field_name, 'MISSING'
    FROM (SELECT enqueued_at, json_keys(object) AS names FROM payloads)
    JOIN ride_fields ON NOT list_contains(names, field_name)
)
GROUP BY field_name, json_kind

-- uses: deliveries, ride_fields
WITH frequencies AS (
    SELECT route, field_name, cell, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM deliveries)
        UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (route))))
    GROUP BY ALL
)
SELECT
    route, field_name AS column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
    (max(length(cell)) FILTER (column_type = 'VARCHAR' AND field_name != 'booking_timestamp'))::INTEGER AS max_length
FROM (SELECT *, unnest(['backfill', 'topic']) AS route FROM ride_fields)
LEFT JOIN frequencies USING (route, field_name)
GROUP BY ALL

-- uses: deliveries, ride_fields
WITH cells AS (
    FROM (SELECT DISTINCT ON (ride_id, route) COLUMNS(*)::VARCHAR FROM deliveries d ORDER BY d.arrival)
        UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (ride_id, route))))
), differences AS (
    SELECT
        ride_id,
        coalesce(string_agg(field_name, ',' ORDER BY place) FILTER (a.cell IS DISTINCT FROM b.cell), '') AS differing
    FROM (FROM cells WHERE route = 'backfill') a
    JOIN (FROM cells WHERE route = 'topic') b USING (ride_id, field_name)
    JOIN (SELECT field_name, row_number() OVER () AS place FROM ride_fields) USING (field_name)
    GROUP BY ride_id
)
SELECT
    ride_id,
    count(*) FILTER (route = 'backfill') AS backfill_count,
    count(*) FILTER (route = 'topic') AS topic_count,
    CASE WHEN differing IS NULL THEN min(route) || '_only' WHEN differing = '' THEN 'same' ELSE 'different' END
        AS outcome,
    differing AS differing_columns
FROM deliveries
LEFT JOIN differences USING (ride_id)
WHERE ride_id IS NOT NULL
GROUP BY ride_id, differing

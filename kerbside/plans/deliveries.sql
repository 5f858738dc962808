-- uses: sent_rides
-- Conformed deliveries, numbered in arrival order, with their pickup and drop-off as instants.
SELECT
    * EXCLUDE (instants) REPLACE (instants[1] AS booking_timestamp, TRY_CAST(trunc(rating) AS BIGINT) AS rating),
    instants[2] AS picked_up_at,
    instants[3] AS dropped_off_at,
    row_number() OVER (ORDER BY arrived_at, route, source_file, partition_id, position) AS arrival
FROM (
    SELECT *, list_transform([booking_timestamp, pickup_timestamp, dropoff_timestamp], lambda t:
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN TRY_CAST(regexp_extract(t, '^.{19}(\.\d{1,6})?') AS TIMESTAMP)
                - coalesce(TRY_CAST(ltrim(regexp_extract(t, '[+-]\d\d:\d\d$'), '+') AS INTERVAL), INTERVAL 0 HOUR)
        END) AS instants
    FROM sent_rides
)

SELECT *, lead(valid_from) OVER (PARTITION BY city_id ORDER BY valid_from) AS valid_to
FROM (
    SELECT *, updated_at AS t,
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN TRY_CAST(regexp_extract(t, '^.{19}(\.\d{1,6})?') AS TIMESTAMP)
                - coalesce(TRY_CAST(ltrim(regexp_extract(t, '[+-]\d\d:\d\d$'), '+') AS INTERVAL), INTERVAL 0 HOUR)
        END AS valid_from
    FROM map_cities
    QUALIFY row_number() OVER (PARTITION BY city_id, valid_from ORDER BY landed_at, source_file, file_row) = 1
)
WHERE city_id IS NOT NULL AND valid_from IS NOT NULL

-- uses: bronze_to_silver, fact_rides, dim_passenger, dim_driver, dim_vehicle, dim_payment, dim_booking, dim_location
WITH wide AS (
    SELECT *, city_updated_at AS t,
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN TRY_CAST(regexp_extract(t, '^.{19}(\.\d{1,6})?') AS TIMESTAMP)
                - coalesce(TRY_CAST(ltrim(regexp_extract(t, '[+-]\d\d:\d\d$'), '+') AS INTERVAL), INTERVAL 0 HOUR)
        END AS city_version
    FROM bronze_to_silver
), counted (table_name, stored, accepted, total) AS (
    SELECT 'dim_passenger', (SELECT count(*) FROM dim_passenger), count(passenger_id), count(*) FROM wide
    UNION ALL SELECT 'dim_driver', (SELECT count(*) FROM dim_driver), count(driver_id), count(*) FROM wide
    UNION ALL SELECT 'dim_vehicle', (SELECT count(*) FROM dim_vehicle), count(vehicle_id), count(*) FROM wide
    UNION ALL SELECT 'dim_payment', (SELECT count(*) FROM dim_payment), count(payment_method_id), count(*) FROM wide
    UNION ALL SELECT 'dim_booking', (SELECT count(*) FROM dim_booking), count(ride_id), count(*) FROM wide
    UNION ALL SELECT 'dim_location', (SELECT count(*) FROM dim_location), count(city_version), count(*) FROM wide
    UNION ALL SELECT
        'fact', (SELECT count(*) FROM fact_rides),
        count(ride_id || pickup_city_id || payment_method_id || driver_id || passenger_id || vehicle_id), count(*)
    FROM wide
)
SELECT table_name, stored AS stored_rows, total - accepted AS rejected_rows, accepted - stored AS absorbed_rows
FROM counted

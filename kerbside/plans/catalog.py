"""Register a lake's tables so that any Spark session can query them by name."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.lake import Lake
from kerbside.plans.refresh import read_tables

# Partial aggregation shuffles one row per ride and input task from each table, even for heavily duplicated rides.
# `min` on a string forces a sort-based aggregate, so the fact, the only input with a region, is aggregated separately.
_RIDE_LINEAGE_SQL = """
    WITH sightings (ride_id, seen_in, booking_timestamp) AS (
        SELECT ride_id, 'backfill', NULL FROM bulk_rides
        UNION ALL SELECT ride_id, 'staged', NULL FROM stg_rides
        UNION ALL SELECT ride_id, 'wide', NULL FROM silver_obt
        UNION ALL SELECT ride_id, 'booking', booking_timestamp FROM dim_booking
    ),
    rides AS (
        SELECT
            ride_id,
            count_if(seen_in = 'backfill') AS backfill_rows,
            count_if(seen_in = 'staged') AS staged_rows,
            count_if(seen_in = 'wide') AS wide_rows,
            count_if(seen_in = 'booking') AS booking_rows,
            max(booking_timestamp) AS booking_timestamp
        FROM sightings
        WHERE ride_id IS NOT NULL
        GROUP BY ride_id
        HAVING staged_rows > 0
    ),
    cities AS (
        SELECT pickup_city_id, count(*) AS versions, min(region) AS region
        FROM dim_location
        WHERE valid_to IS NULL
        GROUP BY pickup_city_id
    ),
    facts AS (
        SELECT ride_id, count(*) AS fact_rows, sum(total_fare) AS fare, sum(versions) AS located, min(region) AS region
        FROM fact LEFT JOIN cities USING (pickup_city_id)
        GROUP BY ride_id
    )
    SELECT
        ride_id,
        backfill_rows,
        staged_rows,
        wide_rows,
        booking_rows,
        coalesce(fact_rows, 0) AS fact_rows,
        booking_timestamp,
        coalesce(fare, 0) AS fact_fare,
        coalesce(located, 0) AS located_rows,
        region
    FROM rides LEFT JOIN facts USING (ride_id)
"""


def register_tables(spark: SparkSession, root: str) -> list[str]:
    """Register the 17 tables under a storage root as temporary views and return their names.

    No data is copied or modified. The views are snapshots as of this call and exclude superseded and
    rejected rows. Call it again to see a later run.
    """
    lake = Lake.for_reading(spark, root)
    if lake is None:
        raise FileNotFoundError(f"No run has finished in {root}.")
    tables = {name: df for (_, name), df in read_tables(lake).items()}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def trace_rides(spark: SparkSession, root: str) -> DataFrame:
    """Return each staged ride's row counts from bronze to gold, with its booking time, fare and current region."""
    register_tables(spark, root)
    return spark.sql(_RIDE_LINEAGE_SQL)

"""Reports on passenger lifetime value, cohort retention, and active passenger counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from kerbside.functions.money import sum_of_cents
from kerbside.functions.times import DAY, time_bucket, utc_date, week_start
from kerbside.operators.windows import with_running_aggregates, with_key_totals
from kerbside.plans.data import open_data
from kerbside.storage.scratch import materialize_with_metrics
from kerbside.storage.tables import Store
from kerbside.streaming.run import for_each_batch

# HyperLogLog sketches have 2**14 registers, for a standard error of 0.8%.
_SKETCH_BITS = 14


def passenger_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each passenger's recency, frequency, spend and global rank by spend.

    Spend of 10^36 or more is returned as null but is still ranked.
    """
    totals = (
        open_data(spark, data_dir)
        .completed_rides("passenger_id", "booking_timestamp", "total_fare")
        .dropna(subset=["passenger_id", "booking_timestamp"])
        .groupBy("passenger_id")
        .agg(
            count("*").alias("ride_count"),
            F.min("booking_timestamp").alias("first_booked_at"),
            F.max("booking_timestamp").alias("last_booked_at"),
            sum_of_cents(col("total_fare")).alias("spend"),
        )
    )
    last_day = time_bucket("last_booked_at", DAY)
    passengers, metrics = materialize_with_metrics(totals, last_day=F.max(last_day))
    spend_counts = with_running_aggregates(
        passengers.groupBy("spend").count(),
        [],
        "spend",
        after={"above": (F.sum, col("count"))},
    )
    # Ties can heavily skew the spend key, so use salting to attach the count of higher spenders to each passenger.
    combined = passengers.unionByName(
        spend_counts.drop("count"), allowMissingColumns=True
    )
    ranked = with_key_totals(
        combined, ["spend"], "passenger_id", richer=(F.max, col("above"))
    )
    return ranked.filter("passenger_id IS NOT NULL").select(
        "passenger_id",
        "ride_count",
        "first_booked_at",
        "last_booked_at",
        (lit(metrics["last_day"]) - last_day).cast("int").alias("days_since_last"),
        col("spend.total").alias("spend"),
        expr("coalesce(richer, 0) + 1 AS spend_rank"),
    )


def passenger_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for passenger cohorts, defined by the week of the first completed ride."""
    rides = (
        open_data(spark, data_dir)
        .completed_rides("passenger_id", "booking_timestamp")
        .dropna()
    )
    # Deduplicate first to limit each passenger's window partition to one row per week.
    active_weeks = rides.select(
        "passenger_id", week_start("booking_timestamp").alias("week")
    ).distinct()
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("passenger_id"))
        )
        .groupBy(
            "cohort_week",
            expr("int(datediff(week, cohort_week) DIV 7)").alias("weeks_since"),
        )
        .agg(count("*").alias("active_count"))
        .withColumn(
            "cohort_size", F.max("active_count").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("active_count") / col("cohort_size"))
    )


def approx_active_passengers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate each city's distinct passenger count per day, per week and overall.

    Each micro-batch of deliveries appends sketches per city and day, which are merged to estimate every period.
    """
    store = Store.at(spark, store_dir)
    sketch_table = store.appended("daily_passenger_sketches")
    deliveries = open_data(spark, data_dir).delivery_stream(
        "passenger_id", "pickup_city_id", "booking_timestamp"
    )
    deliveries = deliveries.drop("arrival")
    sketch_table.declare(daily_passenger_sketches(deliveries).schema)
    for_each_batch(
        deliveries,
        store.progress("daily_passenger_sketches"),
        lambda batch_df, batch_id: sketch_table.append(
            daily_passenger_sketches(batch_df), batch_id
        ),
    )
    return estimate_active_passengers(sketch_table.read())


def daily_passenger_sketches(deliveries: DataFrame) -> DataFrame:
    """Aggregate deliveries into a count and a mergeable HyperLogLog passenger sketch per city and day."""
    # Hash the IDs first because the sketch ignores empty strings.
    return (
        deliveries.dropna(
            subset=["passenger_id", "pickup_city_id", "booking_timestamp"]
        )
        .groupBy("pickup_city_id", utc_date("booking_timestamp").alias("day"))
        .agg(
            count("*").alias("delivery_count"),
            hll_sketch_agg(xxhash64("passenger_id"), _SKETCH_BITS).alias("passengers"),
        )
    )


def estimate_active_passengers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into estimates per day, per week and overall."""
    periods_sql = "stack(3, 'day', day, 'week', trunc(day, 'week'), 'all', NULL) AS (period_kind, period_start)"
    return (
        sketches.selectExpr("*", periods_sql)
        .groupBy("pickup_city_id", "period_kind", "period_start")
        .agg(
            F.sum("delivery_count").alias("delivery_count"),
            hll_sketch_estimate(hll_union_agg("passengers")).alias(
                "passenger_estimate"
            ),
        )
    )

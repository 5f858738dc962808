"""Reports on driver revenue and shifts, trip concurrency, and vehicle change history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    greatest,
    grouping,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from kerbside.functions.money import sum_of_cents, sum_or_zero
from kerbside.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    parse_time,
    seconds_between,
    week_start,
)
from kerbside.operators.changes import build_scd2_history
from kerbside.operators.intervals import (
    compute_daily_peak_concurrency,
    merge_intervals,
    find_overlapping_pairs,
    with_incremental_coverage,
)
from kerbside.operators.ranking import first_per_key, top_per_key
from kerbside.plans.data import RideData, open_data
from kerbside.quality.rules import in_valid_range
from kerbside.schema import CANCELLED, COMPLETED

SHIFT_BREAK = timedelta(hours=2)


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides, cancellations, revenue and ratings per driver."""
    rides = open_data(spark, data_dir).rides(
        "driver_id",
        "vehicle_id",
        "pickup_city_id",
        "ride_status_id",
        "total_fare",
        "tip_amount",
        "rating",
    )
    is_completed = col("ride_status_id") == COMPLETED
    valid_rating = when(is_completed & in_valid_range("rating"), col("rating"))
    metric_exprs = {
        "rides": count("*"),
        "completed": count_if(is_completed),
        "cancelled": count_if(col("ride_status_id") == CANCELLED),
        "revenue": F.sum(when(is_completed, col("total_fare"))),
        "tips": F.sum(when(is_completed, col("tip_amount"))),
        "rated": count(valid_rating),
        "stars": F.sum(valid_rating),
    }
    # A single pass yields (driver, city) rows with the metrics and (driver, vehicle) rows with null metrics.
    partial_aggs = (
        rides.filter("driver_id IS NOT NULL")
        .groupingSets(
            [("driver_id", "pickup_city_id"), ("driver_id", "vehicle_id")],
            "driver_id",
            "pickup_city_id",
            "vehicle_id",
        )
        .agg(
            *(
                when(grouping("vehicle_id") == 1, expr).alias(name)
                for name, expr in metric_exprs.items()
            )
        )
    )
    city_sort_key = (
        "if(pickup_city_id IS NULL, NULL, struct(-rides AS negated, pickup_city_id))"
    )
    return partial_aggs.groupBy("driver_id").agg(
        F.sum("rides").alias("ride_count"),
        F.sum("completed").alias("completed_count"),
        count("vehicle_id").alias("vehicle_count"),
        (F.sum("cancelled") / F.sum("rides")).alias("cancel_rate"),
        sum_or_zero("revenue").alias("revenue"),
        sum_or_zero("tips").alias("tips"),
        F.sum("rated").alias("rated_count"),
        try_divide(F.sum("stars"), F.sum("rated")).alias("mean_rating"),
        F.expr(f"min({city_sort_key}).pickup_city_id AS main_city_id"),
    )


def top_drivers_per_city(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank the top drivers by revenue per city and week. Revenue of 10^36 or more is returned as null."""
    group_cols = ["pickup_city_id", "week_start"]
    driver_revenue = (
        open_data(spark, data_dir)
        .completed_rides(
            "pickup_city_id", "driver_id", "booking_timestamp", "total_fare"
        )
        .dropna()
        .withColumn("week_start", week_start("booking_timestamp"))
        .groupBy(*group_cols, "driver_id")
        .agg(
            sum_of_cents(col("total_fare")).alias("revenue"),
            count("*").alias("ride_count"),
        )
    )
    ranked = top_per_key(
        driver_revenue, group_cols, [desc("revenue"), "driver_id"], places
    )
    return ranked.selectExpr(
        *group_cols, "place", "driver_id", "revenue.total AS revenue", "ride_count"
    )


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize trips into shifts and compute utilization, the share of each shift with a passenger on board."""
    trips = _read_completed_trips(open_data(spark, data_dir), "driver_id").withColumn(
        "trip_count", lit(1)
    )
    trips_with_coverage = with_incremental_coverage(trips, ["driver_id"], "busy")
    return merge_intervals(
        trips_with_coverage, ["driver_id"], SHIFT_BREAK, ["trip_count", "busy"]
    ).select(
        "driver_id",
        col("start").alias("shift_start"),
        col("end").alias("shift_end"),
        "trip_count",
        (col("busy") / MICROS_PER_SECOND).alias("busy_seconds"),
        (col("busy") / micros_between("start", "end")).alias("busy_share"),
    )


def overlapping_driver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of trips by the same driver whose recorded time intervals overlap."""
    trips = _read_completed_trips(
        open_data(spark, data_dir), "driver_id", "ride_id", "vehicle_id"
    )
    return find_overlapping_pairs(trips, ["driver_id"], "ride_id").select(
        "driver_id",
        least("earlier.ride_id", "later.ride_id").alias("ride_id_a"),
        greatest("earlier.ride_id", "later.ride_id").alias("ride_id_b"),
        seconds_between("later.start", least("earlier.end", "later.end")).alias(
            "overlap_seconds"
        ),
        F.expr("earlier.vehicle_id = later.vehicle_id").alias("same_vehicle"),
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per city and day, for fleet sizing."""
    peaks = compute_daily_peak_concurrency(
        _read_completed_trips(open_data(spark, data_dir), "pickup_city_id"),
        ["pickup_city_id"],
    )
    return peaks.withColumnsRenamed({"date": "trip_date", "peak": "peak_trips"})


def vehicle_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each vehicle's plate, colour and type from its ride records."""
    key_cols = ["vehicle_id", "booking_timestamp"]
    tracked_cols = ["license_plate", "vehicle_color", "vehicle_type_id"]
    deliveries = (
        open_data(spark, data_dir)
        .deliveries(*key_cols, *tracked_cols)
        .dropna(subset=key_cols)
    )
    observations = first_per_key(deliveries, key_cols, ["arrival"]).withColumnRenamed(
        "booking_timestamp", "valid_from"
    )
    return build_scd2_history(observations, ["vehicle_id"], tracked_cols)


def _read_completed_trips(data: RideData, key: str, *columns: str) -> DataFrame:
    """Read completed rides with a non-null key and parseable timestamps where `start` is before `end`."""
    rides = data.completed_rides(
        key, *columns, "pickup_timestamp", "dropoff_timestamp"
    ).filter(f"{key} IS NOT NULL")
    interval = struct(
        parse_time(col("pickup_timestamp")).alias("start"),
        parse_time(col("dropoff_timestamp")).alias("end"),
    )
    # The inline generator blocks predicate pushdown, which would parse both timestamps twice.
    return rides.select(key, *columns, inline(array(interval))).filter("start < end")

"""Reports on ride demand by time and location, pickup wait times, and cancellation reasons."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    percentile_approx,
    try_divide,
    weekday,
    when,
)

from kerbside.functions.money import sum_or_zero
from kerbside.functions.times import (
    parse_time,
    seconds_between,
    utc_date,
    utc_hour,
    week_start,
)
from kerbside.operators.ranking import last_per_key
from kerbside.operators.windows import with_running_aggregates
from kerbside.plans.data import open_data
from kerbside.plans.lookups import current_cities
from kerbside.schema import CANCELLED, LOAD_ORDER

PERCENTILES = (50, 90, 99)


def cancellation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cancellation counts, shares and lost fares by city and cancellation reason."""
    data = open_data(spark, data_dir)
    reason_col = "cancellation_reason_id"
    is_cancelled = col("ride_status_id") == CANCELLED
    counts = (
        data.rides("pickup_city_id", reason_col, "ride_status_id", "subtotal")
        .groupBy("pickup_city_id", reason_col)
        .agg(
            count("*").alias("rides"),
            count_if(is_cancelled).alias("cancelled_count"),
            sum_or_zero(when(is_cancelled, col("subtotal"))).alias("lost_fare"),
        )
    )
    share_exprs = {
        "share_of_cancelled": _share_of_city("cancelled_count", "cancelled_count"),
        "share_of_rides": _share_of_city("cancelled_count", "rides"),
    }
    reason_lookup = last_per_key(
        data.table("map_cancellation_reasons"), [reason_col], LOAD_ORDER
    )
    return (
        counts.withColumns(share_exprs)
        .filter("cancelled_count > 0")
        .join(reason_lookup, reason_col, "left")
        .select(
            "pickup_city_id",
            reason_col,
            "cancellation_reason",
            "cancelled_count",
            *share_exprs,
            "lost_fare",
        )
    )


def hourly_demand_and_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand, surge and cancellations by city, weekday and hour."""
    input_cols = (
        "pickup_city_id",
        "booking_timestamp",
        "surge_multiplier",
        "ride_status_id",
    )
    rides = open_data(spark, data_dir).rides(*input_cols)
    return (
        rides.filter("booking_timestamp IS NOT NULL")
        .groupBy(
            "pickup_city_id",
            (weekday(utc_date("booking_timestamp")) + 1).alias("iso_weekday"),
            utc_hour("booking_timestamp").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("ride_count"),
            count_if(col("surge_multiplier") > 1).alias("surged_count"),
            count_if(col("ride_status_id") == CANCELLED).alias("cancelled_count"),
            avg("surge_multiplier").alias("mean_surge"),
        )
        .withColumn("share_of_city", _share_of_city("ride_count", "ride_count"))
    )


def city_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed trips and compute the net flow for each origin-destination city pair."""
    data = open_data(spark, data_dir)
    city_cols = ("pickup_city_id", "dropoff_city_id")
    ride_count = col("ride_count")
    pair_total = F.sum(ride_count).over(
        Window.partitionBy(least(*city_cols), greatest(*city_cols))
    )
    flows = (
        data.completed_rides(*city_cols, "distance_miles")
        .dropna(subset=city_cols)
        .groupBy(*city_cols)
        .agg(count("*").alias("ride_count"), avg("distance_miles").alias("mean_miles"))
        .withColumn("share_of_origin", _share_of_city("ride_count", "ride_count"))
        .withColumn(
            "net_rides",
            when(col(city_cols[0]) == col(city_cols[1]), 0).otherwise(
                2 * ride_count - pair_total
            ),
        )
    )
    city_names = current_cities(data.table("map_cities"), "city")
    for city_col in city_cols:
        flows = flows.join(
            city_names.toDF(city_col, city_col.removesuffix("_id")), city_col, "left"
        )
    metric_cols = ("ride_count", "mean_miles", "share_of_origin", "net_rides")
    return flows.select(*city_cols, "pickup_city", "dropoff_city", *metric_cols)


def pickup_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the wait time from booking to pickup, per city and week.

    Rides are first counted per distinct wait time, and cumulative counts come from a segmented scan,
    so no single task holds all wait times for a large city.
    """
    group_cols = ["pickup_city_id", "week_start"]
    rides = open_data(spark, data_dir).completed_rides(
        "pickup_city_id", "booking_timestamp", "pickup_timestamp"
    )
    wait_times = rides.select(
        "pickup_city_id",
        week_start("booking_timestamp").alias("week_start"),
        seconds_between("booking_timestamp", parse_time(col("pickup_timestamp"))).alias(
            "wait"
        ),
    )
    counts = wait_times.filter("wait >= 0").groupBy(*group_cols, "wait").count()
    count_agg = (F.sum, col("count"))
    cumulative = with_running_aggregates(
        counts,
        group_cols,
        "wait",
        before={"shorter": count_agg},
        after={"longer": count_agg},
    )
    cumulative = cumulative.withColumn("position", expr("coalesce(shorter, 0) + count"))
    predicate_prefix = "position * 100 >= (position + coalesce(longer, 0)) *"
    return cumulative.groupBy(*group_cols).agg(
        F.sum("count").alias("ride_count"),
        *(
            expr(f"min(wait) FILTER (WHERE {predicate_prefix} {pct}) AS p{pct}_seconds")
            for pct in PERCENTILES
        ),
        expr("sum(wait * count) / sum(count) AS mean_seconds"),
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare percentiles per city and vehicle type, with a relative rank error of at most 0.1%."""
    group_cols = ("pickup_city_id", "vehicle_type_id")
    return (
        open_data(spark, data_dir)
        .completed_rides(*group_cols, "total_fare")
        .filter("total_fare IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("ride_count"),
            F.min("total_fare").alias("min_fare"),
            F.max("total_fare").alias("max_fare"),
            percentile_approx(
                "total_fare", [pct / 100 for pct in PERCENTILES], 1000
            ).alias("fares"),
        )
        .withColumns(
            {
                f"p{pct}_fare": col("fares")[index]
                for index, pct in enumerate(PERCENTILES)
            }
        )
        .drop("fares")
    )


def _share_of_city(numerator_col: str, denominator_col: str) -> Column:
    """Divide `numerator_col` by the per-city sum of `denominator_col`, over pre-aggregated rows."""
    return try_divide(
        numerator_col, F.sum(denominator_col).over(Window.partitionBy("pickup_city_id"))
    )

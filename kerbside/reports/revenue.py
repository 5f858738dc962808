"""Revenue by location, time, payment method and vehicle type. Rides are deduplicated, keeping the first delivery."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    lag,
    lead,
    sequence,
    trunc,
    try_divide,
    when,
)

from kerbside.functions.money import (
    RoundedSum,
    digit_group_indices,
    extract_digit_group,
    combine_digit_groups,
    sum_or_zero,
    with_amounts,
)
from kerbside.functions.times import utc_date
from kerbside.operators.joins import broadcast_if_small, join_as_of
from kerbside.plans.data import open_data
from kerbside.plans.lookups import versions_by_load_time, city_versions, current_cities
from kerbside.plans.producer import SUBTOTAL_STEPS
from kerbside.schema import CANCELLED, COMPLETED
from kerbside.storage.tables import Store
from kerbside.streaming.restate import RideSummary

# Deliveries that arrived before this cutoff make up the initial load of the daily table.
INITIAL_LOAD_UNTIL = datetime(2025, 3, 24, tzinfo=UTC)

_DAILY_SUMS = {"revenue": "total_fare", "tips": "tip_amount", "miles": "distance_miles"}


def _daily_totals(rides: DataFrame) -> DataFrame:
    is_completed = col("ride_status_id") == COMPLETED
    return rides.groupBy("booking_date", "pickup_city_id").agg(
        count("*").alias("ride_count"),
        count_if(is_completed).alias("completed_count"),
        count_if(col("ride_status_id") == CANCELLED).alias("cancelled_count"),
        count_distinct("passenger_id").alias("passenger_count"),
        *(
            sum_or_zero(when(is_completed, col(column))).alias(name)
            for name, column in _DAILY_SUMS.items()
        ),
    )


DAILY_CITY_REVENUE = RideSummary(
    "daily_city_revenue",
    keys=["booking_date", "pickup_city_id"],
    group=["booking_date", "pickup_city_id"],
    partition="unix_date(booking_date)",
    assign=lambda rides: rides.withColumn(
        "booking_date", utc_date("booking_timestamp")
    ),
    summarize=_daily_totals,
)


def daily_city_revenue(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    initial_load_until: datetime = INITIAL_LOAD_UNTIL,
) -> DataFrame:
    """Maintain daily rides and revenue per city: an initial load, then incremental updates that restate past days."""
    input_cols = (
        "ride_id",
        "booking_timestamp",
        "pickup_city_id",
        "ride_status_id",
        "passenger_id",
    )
    deliveries = open_data(spark, data_dir).delivery_stream(
        *input_cols, *_DAILY_SUMS.values()
    )
    store = Store.at(spark, store_dir)
    is_initial = col("arrival.arrived_at") < initial_load_until
    return DAILY_CITY_REVENUE.follow(
        deliveries, store, steps={"initial_load": is_initial, "updates": ~is_initial}
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up completed rides and revenue by city, state, region and overall, using the current city hierarchy."""
    data = open_data(spark, data_dir)
    driver_totals = (
        data.completed_rides("pickup_city_id", "driver_id", "total_fare")
        .groupBy("pickup_city_id", "driver_id")
        .agg(
            count("*").alias("rides"),
            count("total_fare").alias("fares"),
            F.sum("total_fare").alias("fare"),
        )
    )
    cities = broadcast_if_small(
        current_cities(data.table("map_cities"), "region", "state")
    )
    return (
        _with_null_row(
            driver_totals.join(cities, F.expr("pickup_city_id = city_id"), "left")
        )
        .rollup("region", "state", "pickup_city_id")
        .agg(
            F.expr(
                "decode(grouping_id(), 0, 'city', 1, 'state', 3, 'region', 'total')"
            ).alias("rollup_level"),
            sum_or_zero("rides").alias("ride_count"),
            count_distinct("driver_id").alias("driver_count"),
            sum_or_zero("fare").alias("revenue"),
            try_divide(F.sum("fare"), F.sum("fares")).alias("mean_fare"),
        )
        .filter("ride_count > 0 OR rollup_level = 'total'")
        .selectExpr("rollup_level", "* EXCEPT (rollup_level)")
    )


def payment_and_vehicle_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and tips by payment method and vehicle type, with all subtotals."""
    group_cols = ("payment_method_id", "vehicle_type_id")
    tip_rate_filter = "FILTER (WHERE tip_amount IS NOT NULL AND subtotal > 0)"
    partial_aggs = (
        open_data(spark, data_dir)
        .completed_rides(*group_cols, "total_fare", "tip_amount", "subtotal")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("ride_count"),
            F.expr("count_if(tip_amount > 0) AS tipped_count"),
            F.sum("total_fare").alias("revenue"),
            F.expr(f"sum(tip_amount) {tip_rate_filter} AS tips"),
            F.expr(f"sum(subtotal) {tip_rate_filter} AS subtotals"),
        )
    )
    return (
        _with_null_row(partial_aggs)
        .cube(*group_cols)
        .agg(
            F.expr(
                "decode(grouping_id(), 0, 'both', 1, 'payment', 2, 'vehicle', 'none')"
            ).alias("grouped_by"),
            *(
                sum_or_zero(name).alias(name)
                for name in ("ride_count", "tipped_count", "revenue")
            ),
            (F.sum("tips") / F.sum("subtotals")).alias("tip_rate"),
        )
        .filter("ride_count > 0 OR grouped_by = 'none'")
        .selectExpr("grouped_by", "* EXCEPT (grouped_by)")
    )


def region_revenue_as_booked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by the pickup city's region as of booking time and its current region."""
    data = open_data(spark, data_dir)
    cities = data.table("map_cities")
    region_history = city_versions(cities, "region").withColumnRenamed(
        "region", "region_then"
    )
    current_regions = current_cities(cities, "region").withColumnRenamed(
        "region", "region_now"
    )
    rides = data.completed_rides("pickup_city_id", "booking_timestamp", "total_fare")
    rides = rides.filter("booking_timestamp IS NOT NULL").withColumnRenamed(
        "pickup_city_id", "city_id"
    )
    return (
        join_as_of(rides, region_history, "city_id", at="booking_timestamp")
        .join(broadcast_if_small(current_regions), "city_id", "left")
        .groupBy(
            trunc(utc_date("booking_timestamp"), "month").alias("booking_month"),
            "region_then",
            "region_now",
        )
        .agg(count("*").alias("ride_count"), sum_or_zero("total_fare").alias("revenue"))
    )


def rate_card_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare subtotals charged at standard rates with those repriced at vehicle type rates as of booking time."""
    data = open_data(spark, data_dir)
    rate_cols = ("base_rate", "per_mile", "per_minute")
    rates = versions_by_load_time(
        data.table("map_vehicle_types"), "vehicle_type_id", *rate_cols
    )
    rides = data.completed_rides(
        "vehicle_type_id",
        "booking_timestamp",
        "distance_miles",
        "duration_minutes",
        "surge_multiplier",
        "subtotal",
    )
    rides = join_as_of(
        rides.withColumnRenamed("subtotal", "stated"),
        rates,
        "vehicle_type_id",
        at="booking_timestamp",
    )
    pricing_steps = {**SUBTOTAL_STEPS, "charged": RoundedSum("stated")}
    rides = with_amounts(
        rides.withColumnRenamed("base_rate", "base_fare"), pricing_steps, "string"
    )

    is_priced = F.expr("subtotal IS NOT NULL AND charged IS NOT NULL")
    group_index = col("digit_group")
    count_conditions = {"priced_count": is_priced, "unpriced_count": ~is_priced}
    amount_cols = {"charged": "charged", "repriced": "subtotal"}
    exploded = rides.withColumn(
        "digit_group", explode(digit_group_indices(*amount_cols.values()))
    )
    partial_sums = exploded.groupBy("vehicle_type_id", group_index).agg(
        *(
            count_if(condition & (group_index == 0)).alias(name)
            for name, condition in count_conditions.items()
        ),
        *(
            sum_or_zero(
                when(is_priced, extract_digit_group(col(column), group_index))
            ).alias(name)
            for name, column in amount_cols.items()
        ),
    )
    total_exprs = {
        "charged": col("charged"),
        "repriced": col("repriced"),
        "gap": F.expr("repriced - charged"),
    }
    return partial_sums.groupBy("vehicle_type_id").agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        *(
            combine_digit_groups(expr, group_index).alias(name)
            for name, expr in total_exprs.items()
        ),
    )


def rolling_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue per city, with rolling seven-day totals and their week-over-week ratio."""
    daily_revenue = (
        open_data(spark, data_dir)
        .completed_rides("pickup_city_id", "booking_timestamp", "total_fare")
        .dropna(subset=["pickup_city_id", "booking_timestamp"])
        .groupBy("pickup_city_id", utc_date("booking_timestamp").alias("day"))
        .agg(sum_or_zero("total_fare").alias("revenue"))
    )
    # Each city now has at most one row per day, so its window partition is bounded by the date range.
    city_window = Window.partitionBy("pickup_city_id")
    gap_filled = (
        daily_revenue.withColumn(
            "until",
            coalesce(date_sub(lead("day").over(city_window.orderBy("day")), 1), "day"),
        )
        .withColumn("booking_date", explode(sequence("day", "until")))
        .selectExpr(
            "pickup_city_id",
            "booking_date",
            "if(booking_date = day, revenue, 0) AS revenue",
        )
    )
    date_window = city_window.orderBy("booking_date")
    prev_week_revenue = lag("revenue_7d", 7).over(date_window)
    return gap_filled.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(date_window.rowsBetween(-6, 0)),
            "revenue_to_date": F.sum("revenue").over(
                date_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    ).withColumn(
        "weekly_ratio",
        when(prev_week_revenue >= 0.005, col("revenue_7d") / prev_week_revenue),
    )


def _with_null_row(totals: DataFrame) -> DataFrame:
    """Append an all-null row so Spark emits a grand total even for empty input. It does not affect the totals."""
    return totals.unionByName(
        totals.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )

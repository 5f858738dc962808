"""Validate rides against the producer's business rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, when

from kerbside.functions.geo import DROPOFF, PICKUP
from kerbside.functions.money import ExceedsCentTolerance, with_amounts
from kerbside.functions.times import MICROS_PER_MINUTE, micros_between, parse_time
from kerbside.plans.data import open_data
from kerbside.plans.deliveries import ROUTES
from kerbside.plans.producer import FARE_STEPS, STANDARD_RATES

# Inclusive ranges of the values that the producer can send.
VALID_RANGES = {
    "distance_miles": (0.5, 50),
    "duration_minutes": (5, 120),
    "surge_multiplier": (1, 2.5),
    "tip_amount": (0, 20),
    "rating": (1, 5),
    "driver_rating": (4, 5),
}
LEAD_MINUTES = (1, 10)


def in_valid_range(column: str) -> Column:
    """Check whether a column's value is within its range in `VALID_RANGES`."""
    return col(column).between(*VALID_RANGES[column])


def validate_ride_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries that pass, fail or have a null input, per route and rule."""
    time_columns = ("booking_timestamp", "pickup_timestamp", "dropoff_timestamp")
    deliveries = open_data(spark, data_dir).deliveries(
        *VALID_RANGES, *PICKUP, *DROPOFF, *time_columns
    )
    deliveries = deliveries.withColumns(
        {name: parse_time(col(name)) for name in time_columns[1:]}
    )
    lead_micros = micros_between(*time_columns[:2])
    trip_micros = micros_between(*time_columns[1:])
    stated_trip_micros = (
        col("duration_minutes").cast("decimal(19, 0)") * MICROS_PER_MINUTE
    )
    has_coordinates = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in (*PICKUP, *DROPOFF))
    )
    rules = {
        **{name: in_valid_range(name) for name in VALID_RANGES},
        "coordinates": when(has_coordinates, PICKUP.in_range() & DROPOFF.in_range()),
        "lead_time": lead_micros.between(
            *(minutes * MICROS_PER_MINUTE for minutes in LEAD_MINUTES)
        ),
        "trip_time": trip_micros == stated_trip_micros,
    }
    rule_results = deliveries.select(
        "arrival.route", *(rule.alias(name) for name, rule in rules.items())
    )
    # Placeholder rows with a null count keep routes with no deliveries in the result.
    routes = spark.range(1).select(explode(lit(list(ROUTES))).alias("route"))
    result_counts = (
        rule_results.groupBy("route", *rules)
        .count()
        .unionByName(routes, allowMissingColumns=True)
    )
    outcomes = {
        "passed_count": "passed",
        "failed_count": "NOT passed",
        "unknown_count": "passed IS NULL",
    }
    return (
        result_counts.unpivot(["route", "count"], list(rules), "rule_name", "passed")
        .groupBy("route", "rule_name")
        .agg(
            *(
                expr(f"coalesce(sum(count) FILTER (WHERE {condition}), 0) AS {name}")
                for name, condition in outcomes.items()
            )
        )
    )


def audit_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fares that differ by more than a cent from the amount recomputed from the ride's stated values."""
    input_columns = (
        "distance_miles",
        "duration_minutes",
        "base_fare",
        "surge_multiplier",
        "tip_amount",
    )
    rides = open_data(spark, data_dir).rides("ride_id", *input_columns, *FARE_STEPS)
    rates = {
        name: rate
        for name, rate in STANDARD_RATES.columns().items()
        if name not in input_columns
    }
    steps = {f"expected_{name}": step for name, step in FARE_STEPS.items()}
    steps |= {
        f"wrong_{name}": ExceedsCentTolerance(name, f"expected_{name}")
        for name in FARE_STEPS
    }
    stack_args = ", ".join(
        f"'{name}', {name}, expected_{name}, wrong_{name}" for name in FARE_STEPS
    )
    fare_checks = with_amounts(rides.withColumns(rates), steps).selectExpr(
        "ride_id",
        f"stack({len(FARE_STEPS)}, {stack_args}) AS (fare_column, stated_amount, expected_amount, wrong)",
    )
    return fare_checks.filter("wrong").drop("wrong")

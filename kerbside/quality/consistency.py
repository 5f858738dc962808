"""Consistency checks for how duplicate deliveries affect tables that keep only the first row per key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    expr,
    inline,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    when,
)

from kerbside.functions.money import sum_or_zero
from kerbside.operators.ranking import first_per_key
from kerbside.plans.data import open_data
from kerbside.plans.deliveries import BACKFILL, ROUTES, TOPIC
from kerbside.plans.star import DRIVERS, FACT, PASSENGERS, VEHICLES
from kerbside.schema import RIDE_COLUMNS

# The attributes of each dimension that may change after a row is first stored.
MUTABLE_ATTRIBUTES = {
    PASSENGERS: ("passenger_name", "passenger_email", "passenger_phone"),
    DRIVERS: ("driver_name", "driver_phone", "driver_license"),
    VEHICLES: ("vehicle_model", "vehicle_color", "license_plate"),
}


def reconcile_backfill_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which routes delivered each ride, and which columns differ between their first deliveries."""
    compared_columns = RIDE_COLUMNS[1:]
    deliveries = (
        open_data(spark, data_dir)
        .deliveries(*RIDE_COLUMNS)
        .filter("ride_id IS NOT NULL")
    )
    packed = deliveries.selectExpr(
        "ride_id", "arrival", f"struct({', '.join(compared_columns)}) AS sent"
    )
    rides = packed.groupBy("ride_id").agg(
        *(
            expr(f"count_if(arrival.route = '{route}') AS {route}_count")
            for route in ROUTES
        ),
        *(
            expr(
                f"min_by(sent, arrival) FILTER (WHERE arrival.route = '{route}') AS {route}"
            )
            for route in ROUTES
        ),
    )
    diff_exprs = ", ".join(
        f"if({BACKFILL}.{name} <=> {TOPIC}.{name}, NULL, '{name}')"
        for name in compared_columns
    )
    in_both_routes = (col("backfill_count") > 0) & (col("topic_count") > 0)
    outcome = (
        when(col("backfill_count") == 0, "topic_only")
        .when(col("topic_count") == 0, "backfill_only")
        .when(col("differing_columns") == "", "same")
        .otherwise("different")
    )
    rides = rides.withColumn(
        "differing_columns", when(in_both_routes, expr(f"concat_ws(',', {diff_exprs})"))
    )
    return rides.select(
        "ride_id",
        "backfill_count",
        "topic_count",
        outcome.alias("outcome"),
        "differing_columns",
    )


def stale_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dimension attributes whose first-seen value differs from the latest delivery."""
    stack_args = ", ".join(
        f"'{table.name}', {table.keys[0]}, array({', '.join(attributes)})"
        for table, attributes in MUTABLE_ATTRIBUTES.items()
    )
    columns = [
        name
        for table, attributes in MUTABLE_ATTRIBUTES.items()
        for name in (*table.keys, *attributes)
    ]
    first_and_latest = (
        open_data(spark, data_dir)
        .deliveries(*columns)
        .selectExpr(
            "arrival",
            f"stack({len(MUTABLE_ATTRIBUTES)}, {stack_args}) AS (table_name, entity_id, details)",
        )
        .filter("entity_id IS NOT NULL")
        .groupBy("entity_id", "table_name")
        .agg(
            min_by("details", "arrival").alias("stored_value"),
            max_by("details", "arrival").alias("latest_value"),
            F.max("arrival.arrived_at").alias("latest_arrived_at"),
        )
    )
    table_names = [table.name for table in MUTABLE_ATTRIBUTES]
    attributes = list(map(list, MUTABLE_ATTRIBUTES.values()))
    attributes_by_table = map_from_arrays(lit(table_names), lit(attributes))
    value_pairs = inline(arrays_zip("column_name", "stored_value", "latest_value"))
    return (
        first_and_latest.withColumn(
            "column_name", attributes_by_table[col("table_name")]
        )
        .select("table_name", "entity_id", value_pairs, "latest_arrived_at")
        .filter("stored_value IS DISTINCT FROM latest_value")
    )


def fact_grain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides that are dropped or duplicated by the fact table's six-column composite key."""
    deliveries = (
        open_data(spark, data_dir)
        .deliveries(*FACT.keys, "total_fare")
        .filter("ride_id IS NOT NULL")
    )
    has_complete_key = expr(" AND ".join(f"{name} IS NOT NULL" for name in FACT.keys))
    rides = (
        first_per_key(deliveries, FACT.keys, ["arrival"])
        .groupBy("ride_id")
        .agg(
            count_if(has_complete_key).alias("fact_rows"),
            min_by("total_fare", "arrival").alias("first_fare"),
            sum_or_zero(when(has_complete_key, col("total_fare"))).alias("fact_fare"),
        )
    )
    problem_expr = "if(fact_rows = 0, 'lost', 'multiplied') AS problem"
    return rides.filter("fact_rows != 1").selectExpr(
        "ride_id", problem_expr, "fact_rows", "first_fare", "fact_fare"
    )

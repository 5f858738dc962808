"""Column profiling and hot key detection for the ride feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, get, lit

from kerbside.plans.data import open_data
from kerbside.plans.deliveries import ROUTES
from kerbside.schema import DOUBLE, RIDE_COLUMNS, STRING, TIMESTAMP, LONG

HOT_KEY_COLUMNS = (
    "passenger_id",
    "driver_id",
    "pickup_location_id",
    "dropoff_location_id",
)

# Each value is unpivoted into a string, long or double column, so that all columns can be counted in one
# shuffle and numbers still compare by value.
_VALUE_TEMPLATES = {
    STRING: "{}, NULL, NULL",
    LONG: "NULL, {}, NULL",
    TIMESTAMP: "NULL, unix_micros({}), NULL",
    DOUBLE: "NULL, NULL, {}",
}

# A frequent-items sketch of this size has a maximum error of 0.03% of its input count.
_MAX_TRACKED_KEYS = 10_000


def profile_staged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact null count, distinct count and top value frequency for each route and ride column."""
    deliveries = open_data(spark, data_dir).deliveries(*RIDE_COLUMNS)
    types = {field.name: field.dataType for field in deliveries.schema}
    stack_args = ", ".join(
        f"{index}, {_VALUE_TEMPLATES[types[name]].format(name)}"
        for index, name in enumerate(RIDE_COLUMNS)
    )
    values = deliveries.selectExpr(
        "arrival.route",
        f"stack({len(RIDE_COLUMNS)}, {stack_args}) AS (at, text, whole, real)",
    )
    frequencies = values.groupBy(*values.columns).count()

    # Placeholder rows with a null count keep every column in the result for routes with no deliveries.
    placeholders = spark.range(len(RIDE_COLUMNS), numPartitions=1).select(
        explode(lit(list(ROUTES))).alias("route"), col("id").cast("int").alias("at")
    )
    is_not_null = "(text IS NOT NULL OR whole IS NOT NULL OR real IS NOT NULL)"
    metrics = {
        "row_count": "coalesce(sum(count), 0)",
        "null_count": f"coalesce(sum(count) FILTER (WHERE NOT {is_not_null}), 0)",
        "distinct_count": f"count_if({is_not_null})",
        "top_count": f"coalesce(max(count) FILTER (WHERE {is_not_null}), 0)",
        "max_length": "max(length(text))",
    }
    profiles = (
        frequencies.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("route", "at")
        .agg(*(expr(f"{metric} AS {name}") for name, metric in metrics.items()))
    )
    return profiles.select(
        "route", get(lit(list(RIDE_COLUMNS)), "at").alias("column_name"), *metrics
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the passengers, drivers and locations that account for at least `min_share` of the deliveries.

    A single pass builds a fixed-size sketch per column, so no key is shuffled. Keys with as little as
    90% of `min_share` may also be reported.
    """
    if min_share < 0.003:
        raise ValueError("The sketch can't tell shares below 0.3% apart.")
    threshold = 0.9 * min_share
    sketches = [f"""struct(
            '{name}' AS key_column,
            approx_top_k({name}, {round(2 / threshold)}, {_MAX_TRACKED_KEYS}) FILTER (WHERE {name} IS NOT NULL) AS commonest,
            count({name}) AS total_count)""" for name in HOT_KEY_COLUMNS]
    deliveries = open_data(spark, data_dir).deliveries(*HOT_KEY_COLUMNS)
    return (
        deliveries.selectExpr(f"array({', '.join(sketches)}) AS sketches")
        .selectExpr("inline(sketches)")
        .selectExpr(
            "key_column",
            "inline(commonest) AS (key_value, estimated_count)",
            "total_count",
        )
        .filter(col("estimated_count") >= threshold * col("total_count"))
    )

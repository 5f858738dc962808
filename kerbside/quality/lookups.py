"""Referential integrity and join fan-out checks for the ride lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from kerbside.functions.money import sum_or_zero
from kerbside.operators.conform import union_all
from kerbside.operators.joins import broadcast_if_small
from kerbside.plans.data import open_data
from kerbside.plans.silver import RIDE_LOOKUPS
from kerbside.schema import KEY_LOOKUPS, lookup_id


def orphan_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries whose foreign key had no matching lookup row on arrival, or still has none."""
    data = open_data(spark, data_dir)
    join_keys = ["key_column", "key_value"]
    lookup_keys = union_all(
        data.table(lookup).selectExpr(
            f"'{column}' AS key_column",
            f"{lookup_id(lookup)} AS key_value",
            "landed_at",
        )
        for column, lookup in KEY_LOOKUPS.items()
    )
    known_keys = lookup_keys.groupBy(*join_keys).agg(
        F.min("landed_at").alias("known_since")
    )
    foreign_keys = data.deliveries(*KEY_LOOKUPS).select(
        "arrival.arrived_at", *KEY_LOOKUPS
    )
    return (
        foreign_keys.unpivot("arrived_at", list(KEY_LOOKUPS), *join_keys)
        .join(broadcast_if_small(known_keys), join_keys, "left")
        .filter(
            "key_value IS NOT NULL AND (known_since IS NULL OR known_since > arrived_at)"
        )
        .groupBy(*join_keys, "known_since")
        .agg(
            count("*").alias("orphan_count"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )


def lookup_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the extra rows and fares that duplicate lookup ids add to the wide table, without building it."""
    data = open_data(spark, data_dir)
    join_keys = [spec.earlier_column for spec in RIDE_LOOKUPS]
    key_totals = (
        data.deliveries(*join_keys, "total_fare")
        .groupBy(*join_keys)
        .agg(count("*").alias("deliveries"), F.sum("total_fare").alias("fare"))
    )
    for key, spec in zip(join_keys, RIDE_LOOKUPS):
        grouped_lookup = data.table(spec.table).groupBy(
            col(lookup_id(spec.table)).alias(key)
        )
        key_totals = key_totals.join(
            grouped_lookup.agg(count("*").alias(f"{key}_rows")), key, "left"
        )
    fanout_expr = " * ".join(f"coalesce({key}_rows, 1)" for key in join_keys)
    extra_copies = col("copies") - 1
    return (
        key_totals.withColumn("copies", expr(fanout_expr))
        .groupBy("copies")
        .agg(
            F.sum("deliveries").alias("delivery_count"),
            (F.sum("deliveries") * extra_copies).alias("extra_rows"),
            sum_or_zero(col("fare") * extra_copies).alias("extra_fare"),
        )
    )

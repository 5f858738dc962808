"""Ad hoc views over table snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, current_timestamp, expr

from kerbside.functions.times import parse_time
from kerbside.operators.conform import union_all
from kerbside.operators.joins import Entry, wide_table
from kerbside.plans.data import MESSAGES, RideData, open_data
from kerbside.plans.deliveries import TOPIC, parse_backfill, parse_messages
from kerbside.plans.lake import BACKFILL_TABLE, STAGING_TABLE, TOPIC_TABLE, Lake
from kerbside.plans.star import FACT
from kerbside.schema import RIDE_COLUMNS

# Rides in the higher-priced vehicle types, excluding known non-card payments.
WIDE_RIDES = (
    Entry("ride", ["ride_id", "total_fare"]),
    Entry(
        "map_vehicle_types",
        ["vehicle_type", "per_mile"],
        on=("ride.vehicle_type_id", "vehicle_type_id"),
        where="per_mile >= 1.5",
    ),
    Entry(
        "map_payment_methods",
        ["payment_method"],
        on=("ride.payment_method_id", "payment_method_id"),
        where="is_card OR requires_auth IS NULL",
    ),
    Entry(
        "map_cities",
        ["city"],
        ("ride.pickup_city_id", "city_id"),
        {"city": "pickup_city"},
        alias="pickup",
    ),
    Entry(
        "map_cities",
        ["city"],
        ("ride.dropoff_city_id", "city_id"),
        {"city": "dropoff_city"},
        alias="dropoff",
    ),
)

# Order lines with their order, customer, part and supplier. Several join keys come from earlier lookups.
WIDE_ORDER_LINES = (
    Entry("lineitem", ["l_orderkey", "l_linenumber", "l_extendedprice"]),
    Entry(
        "orders",
        ["o_orderstatus"],
        ("l_orderkey", "o_orderkey"),
        {"o_orderstatus": "order_status"},
    ),
    Entry(
        "customer", ["c_name"], ("o_custkey", "c_custkey"), {"c_name": "customer_name"}
    ),
    Entry(
        "nation",
        ["n_name"],
        ("c_nationkey", "n_nationkey"),
        {"n_name": "customer_nation"},
    ),
    Entry(
        "region",
        ["r_name"],
        ("n_regionkey", "r_regionkey"),
        {"r_name": "customer_region"},
    ),
    Entry("part", ["p_brand"], ("l_partkey", "p_partkey"), {"p_brand": "part_brand"}),
    Entry(
        "supplier", ["s_name"], ("l_suppkey", "s_suppkey"), {"s_name": "supplier_name"}
    ),
)


def union_rides_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the backfill and topic rides, keeping duplicates and leaving ratings unmodified."""
    data = open_data(spark, data_dir)
    raw_rides = parse_backfill(data.table(BACKFILL_TABLE)).unionByName(
        parse_messages(data.table(MESSAGES))
    )
    return raw_rides.drop("arrival").withColumn(
        "booking_timestamp", parse_time(col("booking_timestamp"))
    )


def first_ride_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first delivery of each ride, with its route, arrival time and the ride's delivery count."""
    deliveries = (
        open_data(spark, data_dir)
        .deliveries(*RIDE_COLUMNS)
        .filter("ride_id IS NOT NULL")
    )
    struct_fields = ", ".join(
        [*RIDE_COLUMNS[1:], "arrival.route", "arrival.arrived_at"]
    )
    rides = deliveries.groupBy("ride_id").agg(
        expr(f"min_by(struct({struct_fields}), arrival) AS first"),
        count("*").alias("delivery_count"),
    )
    return rides.select("ride_id", "first.*", "delivery_count")


def configured_wide_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide ride table defined by `WIDE_RIDES`."""
    data = open_data(spark, data_dir)
    base, *lookups = WIDE_RIDES
    rides = data.deliveries(*base.columns, *(spec.earlier_column for spec in lookups))
    return wide_table(
        WIDE_RIDES, lambda name: rides if name == base.table else data.table(name)
    )


def configured_wide_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide order line table defined by `WIDE_ORDER_LINES`."""
    return wide_table(WIDE_ORDER_LINES, open_data(spark, data_dir).table)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the raw topic, staging and fact tables, with the current timestamp.

    For a lake, count the stored tables. For source tables, return the counts that a load would produce.
    """
    lake = Lake.for_reading(spark, data_dir)
    counts = (
        _actual_counts(lake) if lake else _expected_counts(RideData(spark, data_dir))
    )
    return counts.withColumn("checked_at", current_timestamp())


def _actual_counts(lake: Lake) -> DataFrame:
    tables = {
        TOPIC_TABLE: lake.bronze.appended(TOPIC_TABLE).read(),
        STAGING_TABLE: lake.silver.appended(STAGING_TABLE).read(),
        FACT.name: FACT.read(lake.gold),
    }
    return union_all(
        df.selectExpr(f"'{name}' table_name", "count(*) row_count")
        for name, df in tables.items()
    )


def _expected_counts(data: RideData) -> DataFrame:
    counts_by_key = (
        data.deliveries(*FACT.keys)
        .groupBy(*FACT.keys)
        .agg(
            count("*").alias("deliveries"),
            count_if(col("arrival.route") == TOPIC).alias("messages"),
        )
    )
    totals = counts_by_key.selectExpr(
        f"coalesce(sum(messages), 0) AS {TOPIC_TABLE}",
        f"coalesce(sum(deliveries), 0) AS {STAGING_TABLE}",
        f"count({', '.join(FACT.keys)}) AS {FACT.name}",
    )
    return totals.unpivot([], None, "table_name", "row_count")

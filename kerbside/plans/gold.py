"""Gold layer: merge the wide table into the star schema.

Each gold table runs its own stream over the wide table and reads only the columns it needs.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from kerbside.operators.conform import union_all
from kerbside.operators.hot_keys import join_lookup
from kerbside.operators.joins import Entry
from kerbside.plans.data import RideData, open_data
from kerbside.plans.lake import WIDE_TABLE, Lake
from kerbside.plans.silver import RIDE_LOOKUPS, OpenLookup, build_silver, enrich
from kerbside.plans.star import (
    BOOKINGS,
    DRIVERS,
    FACT,
    LOCATIONS,
    PASSENGERS,
    PAYMENTS,
    STAR_TABLES,
    VEHICLES,
    Scd2StarTable,
    StarTable,
)
from kerbside.schema import RIDE_COLUMNS
from kerbside.session import run_concurrently
from kerbside.storage.scratch import materialize
from kerbside.storage.tables import Store
from kerbside.streaming.merge import Flow, create_merge_session

# The columns that the ride report selects from each table.
_REPORT_COLUMNS = {
    FACT: ("total_fare", "tip_amount"),
    PASSENGERS: ("passenger_name",),
    DRIVERS: ("driver_name",),
    VEHICLES: ("vehicle_make", "vehicle_type"),
    PAYMENTS: ("payment_method",),
    BOOKINGS: ("booking_timestamp", "ride_status_id"),
    LOCATIONS: ("pickup_city", "region"),
}


def build_gold(store: Store, silver: Store) -> None:
    """Merge the new rows of the wide table into all seven gold tables."""
    wide_flow = Flow(
        Store(create_merge_session(silver.spark), silver.root)
        .appended(WIDE_TABLE)
        .stream()
    )
    run_concurrently(
        store.spark,
        (partial(table.maintain, store, wide_flow) for table in STAR_TABLES),
    )


def reconcile_wide_row_counts(store: Store, silver: Store) -> DataFrame:
    """Count the wide rows that each gold table stored, rejected, or deduplicated by key (`absorbed_rows`)."""
    # Duplicates are counted from the wide table alone, so the counts reconcile only if gold has lost no rows.
    # Keys are compared by 128-bit hashes, so all tables share a single shuffle of small rows.
    wide = silver.appended(WIDE_TABLE).read()
    stack_args = []
    for table in STAR_TABLES:
        wide, keys = table.with_key(wide), table.open(store).keys
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
        keys_sql = ", ".join(keys)
        stack_args.append(
            f"'{table.name}', {keys_not_null}, xxhash64(0, {keys_sql}), xxhash64(1, {keys_sql})"
        )
    hashes = wide.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (table_name, complete, high, low)"
    )
    key_counts = hashes.filter("complete").groupBy("table_name", "high", "low").count()

    count_dfs = [
        key_counts.selectExpr(
            "table_name", "'absorbed_rows' AS outcome", "count - 1 AS count"
        )
    ]
    # A zero-count placeholder row keeps each table in the result even if there are no rides.
    names = explode(lit([table.name for table in STAR_TABLES])).alias("table_name")
    count_dfs.append(
        store.spark.range(1, numPartitions=1).select(
            names, lit("").alias("outcome"), expr("0L AS count")
        )
    )
    for table in STAR_TABLES:
        for outcome, df in (
            ("stored_rows", table.read(store)),
            ("rejected_rows", store.rejects(table.name).read()),
        ):
            count_dfs.append(
                df.selectExpr(
                    f"'{table.name}' AS table_name",
                    f"'{outcome}' AS outcome",
                    "1L AS count",
                )
            )
    outcomes = ("stored_rows", "rejected_rows", "absorbed_rows")
    sums = (
        expr(f"sum(if(outcome = '{name}', count, 0)) AS {name}") for name in outcomes
    )
    return union_all(count_dfs).groupBy("table_name").agg(*sums)


def join_star(tables: Mapping[StarTable, DataFrame]) -> DataFrame:
    """Join the fact table to its six dimensions, splitting skewed keys. Each fact row appears exactly once."""
    report = tables[FACT].selectExpr(*FACT.keys, *_REPORT_COLUMNS[FACT])
    for dimension, columns in _REPORT_COLUMNS.items():
        if dimension is not FACT:
            dim_df = (
                tables[dimension].filter("valid_to IS NULL")
                if dimension is LOCATIONS
                else tables[dimension]
            )
            dim_df = dim_df.selectExpr(*dimension.keys, *columns)
            report = join_lookup(
                report, dim_df, dimension.keys, counted_in=tables[FACT]
            )
    return report.selectExpr(
        *FACT.keys, *(name for columns in _REPORT_COLUMNS.values() for name in columns)
    )


def silver_to_gold(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the wide table and the star schema, then reconcile their row counts."""
    data = open_data(spark, data_dir)
    store = Store.at(spark, store_dir)
    build_silver(store, data.delivery_stream(*RIDE_COLUMNS), data.table)
    build_gold(store, silver=store)
    return reconcile_wide_row_counts(store, silver=store)


def dim_passenger(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the passenger dimension, keeping the first record per passenger."""
    return _update_star_table(PASSENGERS, data_dir, Store.at(spark, store_dir))


def dim_driver(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the driver dimension, keeping the first record per driver."""
    return _update_star_table(DRIVERS, data_dir, Store.at(spark, store_dir))


def dim_vehicle(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the vehicle dimension, keeping the first record per vehicle with its make and type labels."""
    return _update_star_table(VEHICLES, data_dir, Store.at(spark, store_dir))


def dim_payment(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the payment dimension with the payment methods used by rides."""
    return _update_star_table(PAYMENTS, data_dir, Store.at(spark, store_dir))


def dim_booking(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the booking dimension with the locations, timestamps and status from each ride's first record."""
    return _update_star_table(BOOKINGS, data_dir, Store.at(spark, store_dir))


def dim_location(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the SCD Type 2 dimension of pickup cities."""
    return _update_star_table(LOCATIONS, data_dir, Store.at(spark, store_dir))


def fact_rides(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the fact table of ride measures and rates, which has a six-column composite key."""
    return _update_star_table(FACT, data_dir, Store.at(spark, store_dir))


def preview_fact(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first rows of the fact table in key order."""
    lake = Lake.for_reading(spark, data_dir)
    data = RideData(spark, data_dir)
    fact = (
        FACT.read(lake.gold)
        if lake
        else FACT.build(_build_wide_rows(FACT, data.deliveries, data.table))
    )
    return fact.orderBy(*FACT.keys).limit(rows)


def star_ride_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row with attributes from its six dimensions."""
    lake = Lake.for_reading(spark, data_dir)
    if lake:
        return join_star({table: table.read(lake.gold) for table in STAR_TABLES})
    return join_star(_build_reported_tables(RideData(spark, data_dir)))


def _build_reported_tables(data: RideData) -> dict[StarTable, DataFrame]:
    """Build the star schema from the source tables, pruned to the columns that the report needs."""
    pruned_tables = [
        replace(table, attributes=_reported_attributes(table)) for table in STAR_TABLES
    ]
    required_columns = {
        name for table in pruned_tables for name in _required_ride_columns(table)
    }
    deliveries = materialize(
        data.deliveries(*(name for name in RIDE_COLUMNS if name in required_columns))
    )

    def build(table: StarTable) -> DataFrame:
        wide = _build_wide_rows(
            table,
            lambda *columns: deliveries.selectExpr(*columns, "arrival"),
            data.table,
        )
        return materialize(table.build(wide))

    return dict(
        zip(
            STAR_TABLES,
            run_concurrently(
                data.spark, (partial(build, table) for table in pruned_tables)
            ),
        )
    )


def _reported_attributes(table: StarTable) -> tuple[str, ...]:
    return (
        (*_REPORT_COLUMNS[table], table.changed_at)
        if isinstance(table, Scd2StarTable)
        else _REPORT_COLUMNS[table]
    )


def _update_star_table(table: StarTable, data_dir: str, store: Store) -> DataFrame:
    data = open_data(create_merge_session(store.spark), data_dir)
    table.maintain(
        store, Flow(_build_wide_rows(table, data.delivery_stream, data.table))
    )
    return table.read(store)


def _build_wide_rows(
    table: StarTable, read_deliveries: Callable[..., DataFrame], open_lookup: OpenLookup
) -> DataFrame:
    """Build wide rows using only the columns and lookups that `table` needs."""
    return enrich(
        read_deliveries(*_required_ride_columns(table)),
        open_lookup,
        _required_lookups(table),
    )


def _required_lookups(table: StarTable) -> list[Entry]:
    return [spec for spec in RIDE_LOOKUPS if set(spec.outputs) & set(table.inputs)]


def _required_ride_columns(table: StarTable) -> list[str]:
    required_columns = {
        *table.inputs,
        *(spec.earlier_column for spec in _required_lookups(table)),
    }
    return [name for name in RIDE_COLUMNS if name in required_columns]

"""Silver layer: load both ingestion routes into one staging table, then enrich it into one wide table.

Nothing is validated, deduplicated or dropped here, and rides are not shuffled as long as the lookups are
small enough to broadcast.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from kerbside.operators.joins import Entry, wide_table
from kerbside.plans.data import open_data
from kerbside.plans.lake import STAGING_TABLE, WIDE_TABLE
from kerbside.schema import LOAD_ORDER, RIDE_COLUMNS
from kerbside.storage.tables import Store
from kerbside.streaming.run import append_stream

# Watermark delay for bookings. It is declared for downstream consumers; late rides are not dropped.
EXPECTED_DELAY_MINUTES = 3

# Lookup joins for the wide table, in join order. Each `load` column holds the lookup row's load order,
# which the gold tables use as a tiebreaker when a duplicate lookup id fans out a delivery.
RIDE_LOOKUPS = (
    Entry(
        "map_vehicle_makes",
        ["vehicle_make", "load"],
        on=("ride.vehicle_make_id", "vehicle_make_id"),
        rename={"load": "vehicle_make_load"},
    ),
    Entry(
        "map_vehicle_types",
        ["vehicle_type", "description", "base_rate", "per_mile", "per_minute", "load"],
        on=("ride.vehicle_type_id", "vehicle_type_id"),
        rename={"load": "vehicle_type_load"},
    ),
    Entry(
        "map_ride_statuses",
        ["ride_status"],
        on=("ride.ride_status_id", "ride_status_id"),
    ),
    Entry(
        "map_payment_methods",
        ["payment_method", "is_card", "requires_auth", "load"],
        on=("ride.payment_method_id", "payment_method_id"),
        rename={"load": "payment_method_load"},
    ),
    Entry(
        "map_cities",
        ["city", "state", "region", "updated_at", "load"],
        on=("ride.pickup_city_id", "city_id"),
        rename={
            "city": "pickup_city",
            "updated_at": "city_updated_at",
            "load": "city_load",
        },
    ),
    Entry(
        "map_cancellation_reasons",
        ["cancellation_reason"],
        on=("ride.cancellation_reason_id", "cancellation_reason_id"),
    ),
)

# Wide table columns, excluding the lineage columns.
WIDE_COLUMNS = (
    *RIDE_COLUMNS,
    *(
        name
        for spec in RIDE_LOOKUPS
        for name in spec.outputs
        if not name.endswith("_load")
    ),
)

OpenLookup = Callable[[str], DataFrame]


def enrich(
    deliveries: DataFrame,
    open_lookup: OpenLookup,
    lookups: Sequence[Entry] = RIDE_LOOKUPS,
) -> DataFrame:
    """Join deliveries to the lookup tables, returning one row per combination of matching lookup rows."""
    base = Entry("ride", deliveries.columns)
    tables = {
        spec.table: open_lookup(spec.table).withColumn("load", struct(*LOAD_ORDER))
        for spec in lookups
    }
    return wide_table([base, *lookups], {base.table: deliveries, **tables}.get)


def stage_deliveries(store: Store, deliveries: DataFrame) -> None:
    """Append a stream of new deliveries to the staging table."""
    append_stream(
        deliveries, store.appended(STAGING_TABLE), store.progress(STAGING_TABLE)
    )


def build_silver(
    store: Store, deliveries: DataFrame, open_lookup: OpenLookup, run_number: int = 1
) -> None:
    """Stage a stream of new deliveries and enrich each one once, using the current lookup tables."""
    stage_deliveries(store, deliveries)
    staged = store.appended(STAGING_TABLE).stream()
    staged = staged.withWatermark(
        "booking_timestamp", f"{EXPECTED_DELAY_MINUTES} minutes"
    )
    wide = enrich(staged, open_lookup).withColumn("run_number", lit(run_number))
    append_stream(wide, store.appended(WIDE_TABLE), store.progress(WIDE_TABLE))


def stage_rides(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream the backfill and the topic into one staging table, and return it."""
    store = Store.at(spark, store_dir)
    stage_deliveries(store, open_data(spark, data_dir).delivery_stream(*RIDE_COLUMNS))
    return store.appended(STAGING_TABLE).read().drop("arrival")


def bronze_to_silver(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build only the silver layer, and return the wide table."""
    data = open_data(spark, data_dir)
    store = Store.at(spark, store_dir)
    build_silver(store, data.delivery_stream(*RIDE_COLUMNS), data.table)
    return store.appended(WIDE_TABLE).read().selectExpr(*WIDE_COLUMNS)

"""Tables that are loaded from the backfill and then updated with corrections from the topic."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.changes import Precedence
from kerbside.plans.data import RideData, open_data
from kerbside.plans.deliveries import BACKFILL, TOPIC
from kerbside.plans.star import DRIVERS, PASSENGERS
from kerbside.schema import RIDE_COLUMNS
from kerbside.storage.tables import KeyedTable, Store
from kerbside.streaming.merge import (
    Flow,
    history_stream,
    create_merge_session,
    upsert_stream,
)


def upsert_latest_rides(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the latest delivery of each ride, applying corrections to tips, ratings, payments and statuses."""
    merge = partial(
        upsert_stream,
        store=Store.at(spark, store_dir),
        name="latest_rides",
        keys=["ride_id"],
        precedence=Precedence(newest="arrived_at", first=["arrival"]),
    )
    return _merge_backfill_then_topic(
        _open_merge_input(data_dir, spark),
        RIDE_COLUMNS,
        ["*", "arrival.arrived_at"],
        merge,
    )


def upsert_current_passengers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the contact details from each passenger's latest booking, regardless of arrival order."""
    columns = [*PASSENGERS.keys, *PASSENGERS.attributes]
    merge = partial(
        upsert_stream,
        store=Store.at(spark, store_dir),
        name="current_passengers",
        keys=PASSENGERS.keys,
        precedence=Precedence(newest="changed_at", first=["arrival"]),
    )
    select_exprs = [*columns, "booking_timestamp AS changed_at", "arrival"]
    return _merge_backfill_then_topic(
        _open_merge_input(data_dir, spark),
        [*columns, "booking_timestamp"],
        select_exprs,
        merge,
    )


def driver_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 driver history, versioned by booking time. Late bookings correct the validity intervals."""
    columns = [*DRIVERS.keys, *DRIVERS.attributes]
    merge = partial(
        history_stream,
        store=Store.at(spark, store_dir),
        name="driver_history",
        keys=DRIVERS.keys,
        first=["arrival"],
    )
    select_exprs = [*columns, "booking_timestamp AS valid_from", "arrival"]
    return _merge_backfill_then_topic(
        _open_merge_input(data_dir, spark),
        [*columns, "booking_timestamp"],
        select_exprs,
        merge,
    )


def _open_merge_input(data_dir: str, spark: SparkSession) -> RideData:
    return open_data(create_merge_session(spark), data_dir)


def _merge_backfill_then_topic(
    data: RideData,
    input_columns: Sequence[str],
    select_exprs: Sequence[str],
    merge: Callable[..., KeyedTable],
) -> DataFrame:
    merge(Flow(data.backfill_stream(*input_columns), BACKFILL).select(*select_exprs))
    return (
        merge(Flow(data.topic_stream(*input_columns), TOPIC).select(*select_exprs))
        .read()
        .drop("arrival")
    )

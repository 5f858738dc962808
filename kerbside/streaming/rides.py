"""Streaming queries that deduplicate, enrich and self-join rides."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, explode

from kerbside.functions.json import decode_payload
from kerbside.functions.times import (
    DAY,
    to_micros,
    micros_between,
    seconds_between,
    time_bucket,
)
from kerbside.operators.joins import join_as_of, join_many_to_many
from kerbside.operators.ranking import top_per_key
from kerbside.plans.data import MESSAGES, open_data
from kerbside.plans.lookups import versions_by_load_time
from kerbside.schema import CANCELLED, MESSAGE_KEY
from kerbside.storage.tables import Store
from kerbside.streaming.restate import RideSummary, upsert_first_deliveries
from kerbside.streaming.run import append_stream, for_each_batch
from kerbside.streaming.state import deduplicate_stream, create_stateful_session

REBOOKING_WINDOW = timedelta(minutes=15)

_ENVELOPE = ("arrival.partition_id", "arrival.position AS message_offset")
_PASSENGER_PICKUP_KEY = ("passenger_id", "pickup_location_id")
_TIME_SLOT_KEY = (*_PASSENGER_PICKUP_KEY, "slot")


def preview_ride_topic(spark: SparkSession, data_dir: str, rows: int = 3) -> DataFrame:
    """Return each partition's latest messages as text, to check that the topic is active and inspect its payloads."""
    stream = (
        open_data(spark, data_dir)
        .stream(MESSAGES)
        .select(*MESSAGE_KEY, "enqueued_at", "message_value")
    )
    store = Store.at(spark, None)
    table = store.appended("preview")
    table.declare(stream.schema)

    def get_latest_messages(messages: DataFrame) -> DataFrame:
        return top_per_key(
            messages, ["partition_id"], [desc("message_offset")], rows
        ).drop("place")

    for_each_batch(
        stream,
        store.progress("preview"),
        lambda messages, batch_id: table.append(
            get_latest_messages(messages), batch_id
        ),
    )
    return (
        get_latest_messages(table.read())
        .withColumn("payload", decode_payload(col("message_value")))
        .drop("message_value")
    )


def stream_dedup_rides(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the first message of each ride, however late its duplicates arrive. Null ride IDs count as one key."""
    columns = ("booking_timestamp", "passenger_id", "total_fare")
    store = Store.at(spark, store_dir)
    table = store.keyed("topic_rides", ["ride_id"])
    messages = open_data(spark, data_dir).topic_stream("ride_id", *columns)
    upsert_first_deliveries(messages, table, store.progress("topic_rides"))
    return table.read().selectExpr(
        "ride_id", *_ENVELOPE, "arrival.arrived_at AS enqueued_at", *columns
    )


def stream_driver_vehicle_pairs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append each distinct driver-vehicle pair the first time it appears in the topic.

    The table feeds licence and insurance checks. A pair has no other columns, so it doesn't
    matter which duplicate is kept, and Spark's built-in stateful deduplication is sufficient.
    """
    store = Store.at(spark, store_dir)
    table = store.appended("driver_vehicle_pairs")
    pairs = (
        open_data(create_stateful_session(spark), data_dir)
        .topic_stream("driver_id", "vehicle_id")
        .dropna()
    )
    append_stream(
        deduplicate_stream(pairs, spread_by="arrival"),
        table,
        store.progress("driver_vehicle_pairs"),
    )
    return table.read()


def stream_enrich_on_arrival(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append each message once, enriched with the most recently loaded lookup rows as of its enqueue time."""
    data = open_data(spark, data_dir)
    store = Store.at(spark, store_dir)
    cities = data.table("map_cities").withColumnsRenamed(
        {"city_id": "pickup_city_id", "city": "pickup_city"}
    )
    lookups = {
        "pickup_city_id": (cities, ["pickup_city", "region"]),
        "vehicle_type_id": (
            data.table("map_vehicle_types"),
            ["vehicle_type", "per_mile"],
        ),
        "payment_method_id": (data.table("map_payment_methods"), ["payment_method"]),
    }
    enriched = data.topic_stream("ride_id", *lookups).selectExpr(
        *_ENVELOPE, "ride_id", *lookups, "arrival.arrived_at"
    )
    for join_key, (lookup_df, columns) in lookups.items():
        enriched = join_as_of(
            enriched,
            versions_by_load_time(lookup_df, join_key, *columns),
            join_key,
            at="arrived_at",
        )
    table = store.appended("enriched_messages")
    append_stream(
        enriched.drop(*lookups, "arrived_at"),
        table,
        store.progress("enriched_messages"),
    )
    return table.read()


def stream_rebookings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Match each cancelled ride to later bookings with the same passenger and pickup within `REBOOKING_WINDOW`."""
    messages = open_data(spark, data_dir).topic_stream(
        "ride_id", *_PASSENGER_PICKUP_KEY, "booking_timestamp", "ride_status_id"
    )
    return REBOOKINGS.follow(messages, Store.at(spark, store_dir)).drop(
        "pickup_location_id", "slot"
    )


def _assign_time_slots(rides: DataFrame) -> DataFrame:
    """Assign each ride to its own time slot and the previous one, the only slots where it can match a cancellation."""
    booking_slot = time_bucket("booking_timestamp", REBOOKING_WINDOW)
    valid_rides = rides.dropna(subset=[*_PASSENGER_PICKUP_KEY, "booking_timestamp"])
    return valid_rides.withColumn(
        "slot", explode(array(booking_slot, booking_slot - 1))
    )


def _match_rebookings(rides: DataFrame) -> DataFrame:
    in_booking_slot = col("slot") == time_bucket("booking_timestamp", REBOOKING_WINDOW)
    cancelled = rides.filter((col("ride_status_id") == CANCELLED) & in_booking_slot)
    cancelled = cancelled.selectExpr(
        *_TIME_SLOT_KEY,
        "ride_id AS cancelled_ride_id",
        "booking_timestamp AS cancelled_at",
    )
    bookings = rides.selectExpr(
        *_TIME_SLOT_KEY, "ride_id AS rebooked_ride_id", "booking_timestamp"
    )
    within_window = micros_between("cancelled_at", "booking_timestamp").between(
        1, to_micros(REBOOKING_WINDOW)
    )
    seconds_later = seconds_between("cancelled_at", "booking_timestamp").alias(
        "seconds_later"
    )
    pairs = (
        join_many_to_many(cancelled, bookings, _TIME_SLOT_KEY)
        .filter(within_window)
        .select(*REBOOKINGS.keys, seconds_later)
    )
    unmatched = cancelled.join(
        pairs.select("cancelled_ride_id").distinct(), "cancelled_ride_id", "left_anti"
    )
    return pairs.unionByName(unmatched.drop("cancelled_at"), allowMissingColumns=True)


REBOOKINGS = RideSummary(
    "rebookings",
    keys=["cancelled_ride_id", "rebooked_ride_id", *_TIME_SLOT_KEY],
    group=_TIME_SLOT_KEY,
    partition=f"slot DIV {DAY // REBOOKING_WINDOW}",
    assign=_assign_time_slots,
    summarize=_match_rebookings,
)

"""Producer: price and encode raw bookings, then publish them as ride confirmation messages."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_subtract

from kerbside.functions.money import RoundedProduct, RoundedSum, with_amounts
from kerbside.functions.text import capitalize, to_single_line
from kerbside.functions.times import format_time
from kerbside.operators.joins import encode_label, build_label_mapping
from kerbside.plans.data import open_data
from kerbside.plans.deliveries import parse_messages
from kerbside.plans.lake import BACKFILL_TABLE
from kerbside.schema import (
    KEY_LOOKUPS,
    LOAD_ORDER,
    LOOKUP_FIELDS,
    RIDE_COLUMNS,
    lookup_id,
    get_label_column,
)
from kerbside.sources.topic import MessageFiles, Topic, to_messages
from kerbside.storage.scratch import create_scratch_dir

BOOKINGS_TABLE = "ride_bookings"


@dataclass(frozen=True)
class RateCard:
    """Fare rates before surge pricing, as constants or columns."""

    base: float | Column
    per_mile: float | Column
    per_minute: float | Column

    def columns(self) -> dict[str, Column]:
        """Return the rates keyed by the column names that the pricing steps use."""
        return {
            "base_fare": lit(self.base),
            "per_mile": lit(self.per_mile),
            "per_minute": lit(self.per_minute),
        }


# These rates apply to all vehicle types, and to cancelled rides too.
STANDARD_RATES = RateCard(base=2.50, per_mile=1.75, per_minute=0.35)

# Pricing steps. Each amount is rounded to cents before the next step uses it. Surge doesn't apply to the tip.
SUBTOTAL_STEPS = {
    "distance_fare": RoundedProduct("per_mile", "distance_miles"),
    "time_fare": RoundedProduct("per_minute", "duration_minutes"),
    "subtotal": RoundedProduct(
        "surge_multiplier", "base_fare", "distance_fare", "time_fare"
    ),
}
FARE_STEPS = {**SUBTOTAL_STEPS, "total_fare": RoundedSum("subtotal", "tip_amount")}


def with_fares(bookings: DataFrame, rates: RateCard = STANDARD_RATES) -> DataFrame:
    """Add all five fare columns. A null input propagates only to the amounts that depend on it."""
    return with_amounts(bookings.withColumns(rates.columns()), FARE_STEPS).drop(
        "per_mile", "per_minute"
    )


def with_trip_times(bookings: DataFrame) -> DataFrame:
    """Add the booking, pickup and drop-off timestamps as strings in the message format."""
    pickup = col("pickup_time")
    return bookings.withColumns(
        {
            "booking_timestamp": format_time(
                pickup, try_subtract(lit(0), "lead_minutes")
            ),
            "pickup_timestamp": format_time(pickup),
            "dropoff_timestamp": format_time(pickup, col("duration_minutes")),
        }
    )


def with_clean_text(bookings: DataFrame) -> DataFrame:
    """Normalize each address to a single line and capitalize the vehicle model."""
    addresses = {
        name: to_single_line(col(name))
        for name in ("pickup_address", "dropoff_address")
    }
    return bookings.withColumns(
        {**addresses, "vehicle_model": capitalize(col("vehicle_model"))}
    )


def with_lookup_ids(
    bookings: DataFrame, open_lookup: Callable[[str], DataFrame]
) -> DataFrame:
    """Replace the seven labels with lookup ids. Duplicate labels resolve to the last loaded lookup row."""
    mappings = {
        name: build_label_mapping(
            open_lookup(name), get_label_column(name), lookup_id(name), LOAD_ORDER
        )
        for name in LOOKUP_FIELDS
    }
    for key, lookup in KEY_LOOKUPS.items():
        bookings = encode_label(
            bookings, mappings[lookup], key.removesuffix("_id"), key
        )
    return bookings


def publish_bookings(
    bookings: DataFrame, open_lookup: Callable[[str], DataFrame], topic: Topic
) -> None:
    """Publish one ride confirmation per booking. Values that can't be derived are sent as null."""
    confirmations = with_clean_text(
        with_trip_times(with_fares(with_lookup_ids(bookings, open_lookup)))
    )
    topic.send(to_messages(confirmations, RIDE_COLUMNS))


def publish_backfill(backfill: DataFrame, topic: Topic) -> None:
    """Publish each backfill row as a message, with its source file and row number in the headers.

    Each ride's rows are sent together and in load order, so consumers see the same first delivery. Range
    partitioning spreads even a heavily skewed ride across tasks without reordering its rows.
    """
    ordered = backfill.repartitionByRange("ride_id", *LOAD_ORDER).sortWithinPartitions(
        "ride_id", *LOAD_ORDER
    )
    topic.send(to_messages(ordered, RIDE_COLUMNS, headers=["source_file", "file_row"]))


def encode_booking_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's lookup ids and its number of unmatched labels."""
    data = open_data(spark, data_dir)
    unknown_count_sql = " + ".join(f"int({key} IS NULL)" for key in KEY_LOOKUPS)
    encoded = with_lookup_ids(data.table(BOOKINGS_TABLE), data.table)
    return encoded.selectExpr(
        "ride_id", *KEY_LOOKUPS, f"{unknown_count_sql} AS unknown_labels"
    )


def price_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's fares at the standard rates."""
    priced = with_fares(open_data(spark, data_dir).table(BOOKINGS_TABLE))
    return priced.select(
        "ride_id", "base_fare", "distance_fare", "time_fare", "subtotal", "total_fare"
    )


def derive_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booking, pickup and drop-off timestamps of each booking as strings."""
    trip_times = with_trip_times(open_data(spark, data_dir).table(BOOKINGS_TABLE))
    return trip_times.select(
        "ride_id", "booking_timestamp", "pickup_timestamp", "dropoff_timestamp"
    )


def clean_booking_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's cleaned addresses and vehicle model."""
    cleaned = with_clean_text(open_data(spark, data_dir).table(BOOKINGS_TABLE))
    return cleaned.select(
        "ride_id", "pickup_address", "dropoff_address", "vehicle_model"
    )


def publish_ride_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all bookings to message files and return the rides parsed back from the payloads."""
    data = open_data(spark, data_dir)
    topic = MessageFiles(create_scratch_dir(spark, "topic"))
    publish_bookings(data.table(BOOKINGS_TABLE), data.table, topic)
    return parse_messages(topic.sent(spark)).drop("arrival")


def replay_backfill_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the backfill to message files and return each message with its source file and row number."""
    topic = MessageFiles(create_scratch_dir(spark, "topic"))
    publish_backfill(open_data(spark, data_dir).table(BACKFILL_TABLE), topic)
    return topic.sent(spark).selectExpr(
        "string(headers[0].value) AS source_file",
        "bigint(string(headers[1].value)) AS file_row",
        "message_key",
        "string(message_value) AS payload",
    )

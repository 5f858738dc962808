"""Data quality checks for the ride topic: invalid, missing and late messages, and schema drift."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    length,
    lit,
    struct,
    transform,
    when,
)

from kerbside.functions.json import (
    decode_payload,
    matches_schema,
    deduplicate_members,
    object_members,
)
from kerbside.functions.money import sum_or_zero
from kerbside.functions.times import (
    MICROS_PER_SECOND,
    to_micros,
    micros_between,
    utc_date,
)
from kerbside.operators.windows import SEGMENT_ROWS, Aggregate, with_running_aggregates
from kerbside.plans.data import MESSAGES, open_data
from kerbside.plans.deliveries import conform, parse_messages
from kerbside.plans.silver import EXPECTED_DELAY_MINUTES
from kerbside.schema import RIDE_COLUMNS, RIDE_FIELDS, build_schema
from kerbside.storage.scratch import materialize
from kerbside.storage.tables import Store
from kerbside.streaming.run import cached, for_each_batch

CLEAN_TABLE = "clean_rides"
QUARANTINE_TABLE = "quarantined_messages"


def quarantine_ride_messages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store valid messages as rides; quarantine and return invalid ones with their failure reason and payload."""
    store = Store.at(spark, store_dir)
    route_messages(store, open_data(spark, data_dir).stream(MESSAGES))
    return store.appended(QUARANTINE_TABLE).read().drop("enqueued_at")


def route_messages(store: Store, messages: DataFrame) -> None:
    """Append each new message in a stream exactly once, to the clean table as a delivery or to the quarantine table."""
    validated = validate_messages(messages)
    clean_table = store.appended(CLEAN_TABLE)
    quarantine_table = store.appended(QUARANTINE_TABLE)

    def select_valid(df: DataFrame) -> DataFrame:
        return df.filter("reason IS NULL").drop("reason", "payload")

    def select_invalid(df: DataFrame) -> DataFrame:
        envelope_columns = (
            "arrival.partition_id",
            "arrival.position AS message_offset",
            "arrival.arrived_at AS enqueued_at",
        )
        return df.filter("reason IS NOT NULL").selectExpr(
            *envelope_columns, "reason", "ride_id", "payload"
        )

    def route_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            clean_table.append(select_valid(batch_df), batch_id)
            quarantine_table.append(
                select_invalid(batch_df).hint("rebalance"), batch_id
            )

    clean_table.declare(select_valid(validated).schema)
    quarantine_table.declare(select_invalid(validated).schema)
    for_each_batch(validated, store.progress(QUARANTINE_TABLE), route_batch)


def validate_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse messages into deliveries, setting `reason` (the first failed check) and `payload` for invalid ones."""
    value = col("message_value")
    schema_matches = col("fits")
    rides = conform(parse_messages(messages, keep=["message_value", *keep]))
    reason = (
        when(value.isNull() | (length(value) == 0), "empty")
        .when(schema_matches.isNull(), "not_an_object")
        .when(~schema_matches, "wrong_type")
        .when(col("ride_id").isNull(), "no_ride_id")
        .when(col("booking_timestamp").isNull(), "bad_booking_time")
    )
    validated = rides.withColumn(
        "fits", matches_schema("message_value", build_schema(RIDE_FIELDS))
    ).withColumn("reason", reason)
    payload = when(col("reason").isNotNull(), decode_payload(value))
    return validated.withColumn("payload", payload).drop("fits", "message_value")


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payloads by field and JSON type to detect schema drift: added fields, missing fields and type changes."""
    members = explode(array(object_members("message_value")))
    payloads = (
        open_data(spark, data_dir)
        .table(MESSAGES)
        .select(members.alias("members"), "enqueued_at")
    )
    # Nearly all payloads share a few schemas, so aggregate by schema before exploding into fields.
    schema_counts = payloads.groupBy("members").agg(
        count("*").alias("message_count"),
        F.min("enqueued_at").alias("first_seen_at"),
        F.max("enqueued_at").alias("last_seen_at"),
    )
    missing_fields = transform(
        array_except(lit(list(RIDE_COLUMNS)), col("members.name")),
        lambda name: struct(name.alias("name"), lit("missing").alias("kind")),
    )
    fields = schema_counts.select(
        "*", inline(concat(deduplicate_members("members"), missing_fields))
    )
    return fields.groupBy(
        col("name").alias("field_name"),
        expr("if(kind = 'integer', 'number', kind)").alias("json_kind"),
        col("name").isin(*RIDE_COLUMNS).alias("in_schema"),
    ).agg(
        F.sum("message_count").alias("message_count"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing offset ranges within each partition, which may indicate lost messages."""
    messages = (
        open_data(spark, data_dir)
        .table(MESSAGES)
        .select("partition_id", "message_offset", "enqueued_at")
    )
    previous = (F.max, struct("message_offset", "enqueued_at"))
    with_previous = _scan_offsets(messages, previous=previous)
    return with_previous.filter(
        "previous.message_offset + 1 < message_offset"
    ).selectExpr(
        "partition_id",
        "previous.message_offset + 1 AS first_missing",
        "message_offset - 1 AS last_missing",
        "message_offset - 1 - previous.message_offset AS missing_count",
        "previous.enqueued_at AS enqueued_before",
        "enqueued_at AS enqueued_after",
    )


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per partition and day, the messages and fares that would be lost by dropping late rows."""
    messages = open_data(spark, data_dir).table(MESSAGES)
    envelope_columns = ["partition_id", "message_offset", "enqueued_at"]
    bookings = conform(
        parse_messages(messages, ["booking_timestamp", "total_fare"], envelope_columns)
    ).drop("arrival")
    lateness = micros_between("booking_timestamp", "newest_booking")
    is_late = lateness > to_micros(timedelta(minutes=EXPECTED_DELAY_MINUTES))
    return (
        _scan_offsets(
            materialize(bookings), newest_booking=(F.max, col("booking_timestamp"))
        )
        .groupBy("partition_id", utc_date("enqueued_at").alias("enqueued_date"))
        .agg(
            count("*").alias("message_count"),
            count_if(col("booking_timestamp").isNull()).alias("untimed_count"),
            count_if(is_late).alias("late_count"),
            (F.max(when(is_late, lateness)) / MICROS_PER_SECOND).alias(
                "max_late_seconds"
            ),
            sum_or_zero(when(is_late, col("total_fare"))).alias("late_fare"),
        )
    )


def _scan_offsets(messages: DataFrame, **aggregates: Aggregate) -> DataFrame:
    """Add running aggregates over each partition's preceding messages. Offsets are unique, so segments stay small."""
    segment = expr(f"message_offset DIV {SEGMENT_ROWS}")
    return with_running_aggregates(
        messages, ["partition_id"], "message_offset", aggregates, segment=segment
    )

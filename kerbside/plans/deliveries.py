"""Conform deliveries, the ride records received from the backfill or the topic, to a common schema.

Every delivery has an `arrival` struct that sorts in arrival order: by time, then backfill rows by
file and row, then messages by partition and offset. This column determines which record is
"first seen", so results never depend on the order in which Spark reads rows.

All functions accept both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline

from kerbside.functions.json import parse_object
from kerbside.functions.times import parse_time
from kerbside.operators.conform import require_columns
from kerbside.operators.ranking import first_per_key
from kerbside.schema import LOAD_FIELDS, RIDE_COLUMNS, RIDE_FIELDS, build_schema

BACKFILL = "backfill"
TOPIC = "topic"
ROUTES = (BACKFILL, TOPIC)

_BACKFILL_ARRIVAL = f"""struct(
    landed_at AS arrived_at, '{BACKFILL}' AS route, source_file, CAST(NULL AS BIGINT) AS partition_id,
    file_row AS position) AS arrival"""
_TOPIC_ARRIVAL = f"""struct(
    enqueued_at AS arrived_at, '{TOPIC}' AS route, CAST(NULL AS STRING) AS source_file, partition_id,
    message_offset AS position) AS arrival"""


def parse_backfill(
    backfill: DataFrame, columns: Sequence[str] = RIDE_COLUMNS
) -> DataFrame:
    """Select the raw ride columns and `arrival` from backfill rows. Raises if a column is missing."""
    return require_columns(backfill, [*columns, *LOAD_FIELDS]).selectExpr(
        *columns, _BACKFILL_ARRIVAL
    )


def parse_messages(
    messages: DataFrame, columns: Sequence[str] = RIDE_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the raw ride columns and `arrival` from messages. A malformed payload yields null ride columns.

    Only the requested fields are converted. They are flattened by a generator, which blocks predicate
    pushdown, so each payload is parsed once regardless of downstream operations.
    """
    ride = parse_object("message_value", build_schema(RIDE_FIELDS, columns))
    return messages.select(inline(array(ride)), expr(_TOPIC_ARRIVAL), *keep)


def conform(df: DataFrame) -> DataFrame:
    """Parse `booking_timestamp` as a timestamp and truncate `rating` to an integer, if those columns exist."""
    columns = df.columns
    if "booking_timestamp" in columns:
        df = df.withColumn("booking_timestamp", parse_time(col("booking_timestamp")))
    if "rating" in columns:
        df = df.withColumn(
            "rating",
            expr("CASE WHEN rating < pow(2, 63) THEN try_cast(rating AS BIGINT) END"),
        )
    return df


def union_deliveries(
    backfill: DataFrame, messages: DataFrame, columns: Sequence[str] = RIDE_COLUMNS
) -> DataFrame:
    """Return one conformed row per backfill row and per message, keeping duplicates."""
    return conform(
        parse_backfill(backfill, columns).unionByName(parse_messages(messages, columns))
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by `ride_id`, keeping the row that arrived first. Rows with a null id are dropped."""
    return first_per_key(
        deliveries.filter("ride_id IS NOT NULL"), ["ride_id"], ["arrival"]
    )

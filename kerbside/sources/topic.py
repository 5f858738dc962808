"""The ride topic, backed by either a Kafka broker or Parquet files of messages."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
)

from kerbside.functions.json import serialize_object
from kerbside.schema import MESSAGE_FIELDS, build_schema
from kerbside.session import derive_session
from kerbside.sources.parquet import stream_parquet
from kerbside.storage.folder import Folder
from kerbside.storage.tables import AppendTable, Store
from kerbside.streaming.run import append_stream

DEFAULT_BATCH_MESSAGES = 10_000

_SEGMENTS_PER_BATCH = 4


class Topic(Protocol):
    """Interface for producing and consuming messages."""

    def stream(self, store: Store) -> DataFrame:
        """Stream messages from the earliest offset, with the `MESSAGE_FIELDS` schema, for the job that owns `store`."""

    def send(self, messages_df: DataFrame) -> None:
        """Send messages built by `to_messages`, raising an error if any delivery fails."""


def to_messages(
    df: DataFrame, fields: Sequence[str], headers: Sequence[str] = ()
) -> DataFrame:
    """Serialize each row as a keyless message, with `fields` as the JSON payload and `headers` as message headers."""
    header_structs = ", ".join(
        f"struct('{name}', CAST(CAST(`{name}` AS STRING) AS BINARY))"
        for name in headers
    )
    return df.select(
        serialize_object(fields).cast("binary").alias("value"),
        expr(
            f"CAST(array({header_structs}) AS ARRAY<STRUCT<key: STRING, value: BINARY>>)"
        ).alias("headers"),
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the message schema."""
    return records_df.selectExpr(
        "key AS message_key",
        "value AS message_value",
        "topic",
        "CAST(partition AS BIGINT) AS partition_id",
        "offset AS message_offset",
        "timestamp AS enqueued_at",
        "timestampType AS timestamp_type",
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka-compatible broker. Requires Spark's Kafka connector.

    Attributes:
        servers: Comma-separated bootstrap servers, each as `host:port`.
        name: Topic name.
        username: Used with `password` for SASL PLAIN authentication over TLS.
        max_messages_per_batch: Maximum messages per micro-batch, or None for no limit.
        options: Additional connector options, which override those set here.
    """

    servers: str
    name: str
    username: str | None = None
    password: str = field(default="", repr=False)
    max_messages_per_batch: int | None = DEFAULT_BATCH_MESSAGES
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, store: Store) -> DataFrame:
        """Subscribe from the earliest offsets, failing if the broker has dropped unread messages."""
        # With more tasks than Kafka partitions, a hot partition's offset range is split across tasks.
        reader = store.spark.readStream.option(
            "minPartitions", store.spark.sparkContext.defaultParallelism
        )
        return from_kafka_records(
            reader.format("kafka").options(**self.read_options()).load()
        )

    def send(self, messages_df: DataFrame) -> None:
        """Send messages from the executors. Delivery is at-least-once: task retries may produce duplicates."""
        messages_df.write.format("kafka").options(**self.write_options()).save()

    def read_options(self) -> dict[str, str]:
        """Return the Kafka source options."""
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.max_messages_per_batch)}
            if self.max_messages_per_batch
            else {}
        )
        subscription = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "true",
        }
        return {
            **self._connection(),
            **subscription,
            "kafka.session.timeout.ms": "10000",
            **rate_limit,
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            **self._connection(),
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def _connection(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.request.timeout.ms": "10000",
        }
        if self.username is not None:
            options["kafka.security.protocol"] = "SASL_SSL"
            options["kafka.sasl.mechanism"] = "PLAIN"
            options["kafka.sasl.jaas.config"] = (
                "org.apache.kafka.common.security.plain.PlainLoginModule required"
                f" username={_quote(self.username)} password={_quote(self.password)};"
            )
        return options


@dataclass(frozen=True)
class MessageFiles:
    """A topic backed by Parquet files with the `MESSAGE_FIELDS` schema, such as a broker archive.

    Attributes:
        path: A single file, or a directory that receives new files.
        name: Topic name assigned to sent messages.
        max_messages_per_batch: Maximum messages per micro-batch, or None to read whole files in
            large batches, which is the fastest way to process a backlog.
    """

    path: str
    name: str = "rides"
    max_messages_per_batch: int | None = None

    def stream(self, store: Store) -> DataFrame:
        """Stream messages, processing each file once.

        Spark can't split a file across micro-batches. To enforce a batch limit, new files are first
        spooled into small segments in the store. The job's checkpoint tracks either the source files
        or the segments, so a limit can't be added to a store that started without one.
        """
        schema = build_schema(MESSAGE_FIELDS)
        batch_limit = self.max_messages_per_batch
        spool = Folder(store.spark, f"{store.root}/spool")
        if not batch_limit and not spool.has("segments"):
            if not spool.has("unused"):
                spool.write_text("unused", "This store reads message files directly.\n")
            return stream_parquet(store.spark, self.path, schema)
        if spool.has("unused"):
            raise ValueError(
                "This store reads message files without a cap; setting one takes a full refresh."
            )

        files_per_batch = min(batch_limit or 0, _SEGMENTS_PER_BATCH)
        spool_session = derive_session(
            store.spark,
            {
                "spark.sql.files.maxRecordsPerFile": (
                    batch_limit // files_per_batch if batch_limit else 0
                )
            },
        )
        segments = store.appended("segments", "spool")
        append_stream(
            stream_parquet(spool_session, self.path, schema),
            segments,
            store.progress("spool"),
        )
        return segments.stream(files_per_batch=files_per_batch)

    def send(self, messages_df: DataFrame) -> None:
        """Append messages atomically. Each task writes one topic partition, using previously unused offsets."""
        spark = messages_df.sparkSession
        table = AppendTable(spark, self.path)
        table.declare(build_schema(MESSAGE_FIELDS).add(messages_df.schema["headers"]))
        next_offset = (
            table.read().agg(expr("coalesce(max(message_offset) + 1, 0)")).scalar()
        )
        index_in_partition = monotonically_increasing_id() - shiftleft(
            spark_partition_id().cast("long"), 33
        )
        records_df = messages_df.select(
            lit(None).cast("binary").alias("message_key"),
            col("value").alias("message_value"),
            lit(self.name).alias("topic"),
            spark_partition_id().cast("long").alias("partition_id"),
            (next_offset + index_in_partition).alias("message_offset"),
            current_timestamp().alias("enqueued_at"),
            lit(0).alias("timestamp_type"),
            "headers",
        )
        table.append(records_df, f"sent-{uuid4().hex}")

    def sent(self, spark: SparkSession) -> DataFrame:
        """Read the messages written by `send`, including their headers."""
        return AppendTable(spark, self.path).read()


def _quote(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'

"""Test reading from and writing to the ride topic."""

import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbside.plans.bronze import load_topic
from kerbside.plans.data import open_data
from kerbside.plans.deliveries import deduplicate_deliveries, parse_messages
from kerbside.plans.producer import publish_backfill, replay_backfill_to_topic
from kerbside.schema import MESSAGE_FIELDS, RIDE_COLUMNS, build_schema
from kerbside.session import derive_session
from kerbside.sources.topic import (
    KafkaTopic,
    MessageFiles,
    from_kafka_records,
    to_messages,
)
from kerbside.streaming.run import for_each_batch
from tests.comparison import collect_sorted_rows
from tests.samples import ride


def test_batch_size_does_not_exceed_limit(feed, store):
    feed.send(*(ride(str(i)) for i in range(25)))
    batch_sizes = []
    stream = MessageFiles(feed.path("ride_messages"), max_messages_per_batch=9).stream(
        store
    )
    for_each_batch(
        stream,
        store.progress("sizes"),
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    assert sum(batch_sizes) == 25 and max(batch_sizes) <= 9


def test_restarts_with_different_batch_limits_load_messages_exactly_once(feed, store):
    # The malformed payloads are synthetic.
    for batch_limit, payloads in (
        (1, [None, b""]),
        (None, [b"\xff{"]),
        (5, [b" x "]),
        (5, []),
    ):
        feed.send(*payloads)
        load_topic(
            store,
            MessageFiles(
                feed.path("ride_messages"), max_messages_per_batch=batch_limit
            ),
        )
    raw_df = (
        store.appended("rides_raw")
        .read()
        .select("message_offset", "message_value", "rides")
    )
    assert collect_sorted_rows(raw_df) == [
        (1, None, None),
        (2, b"", ""),
        (3, b"\xff{", "�{"),
        (4, b" x ", " x "),
    ]


def test_rejects_batch_limit_that_would_reload_topic(feed, store):
    load_topic(
        store, MessageFiles(feed.path("ride_messages"), max_messages_per_batch=None)
    )
    with pytest.raises(ValueError, match="full refresh"):
        load_topic(
            store, MessageFiles(feed.path("ride_messages"), max_messages_per_batch=10)
        )


def test_raises_when_unprocessed_message_file_is_deleted(feed, store):
    message_file = feed.send(ride("lost"))
    topic = MessageFiles(feed.path("ride_messages"), max_messages_per_batch=None)
    with pytest.raises(StreamingQueryException):
        for_each_batch(
            topic.stream(store),
            store.progress("rides_raw"),
            lambda batch_df, batch_id: 1 / 0,
        )
    Path(message_file).unlink()
    with pytest.raises(FileNotFoundError, match=Path(message_file).name):
        load_topic(store, topic)


def test_sent_messages_can_be_consumed(spark, store, tmp_path):
    topic = MessageFiles(str(tmp_path / "topic"))
    for start_id in (0, 20):
        topic.send(to_messages(spark.range(start_id, start_id + 20), ["id"]))
    load_topic(store, topic)
    raw_df = store.appended("rides_raw").read()
    assert sorted(json.loads(row.rides)["id"] for row in raw_df.collect()) == list(
        range(40)
    )
    assert raw_df.select("partition_id", "message_offset").distinct().count() == 40


def test_send_propagates_errors(spark, tmp_path):
    (tmp_path / "file").write_text("not a folder")
    with pytest.raises(Exception, match="file"):
        MessageFiles(str(tmp_path / "file" / "topic")).send(
            to_messages(spark.range(1), ["id"])
        )


def test_backfill_json_round_trip_is_lossless(spark, feed, data_dir):
    shutil.copyfile(
        f"{data_dir}/bulk_rides.parquet", f"{feed.path('bulk_rides')}/sample.parquet"
    )
    edge_cases = {
        "pickup_address": '"\\\n\x00 😀',
        "duration_minutes": -(2**63),
        "rating": 0.1 + 0.2,
        "total_fare": 1e300,
    }
    feed.load("bulk_rides", ride(None, **edge_cases), {})
    rows = pq.read_table(feed.path("bulk_rides")).to_pylist()
    expected = {
        (row["source_file"], row["file_row"], None): [
            (name, row[name]) for name in RIDE_COLUMNS
        ]
        for row in rows
    }
    messages = replay_backfill_to_topic(spark, feed.dir).collect()
    assert len(messages) == len(rows)
    assert {
        row[:3]: list(json.loads(row.payload).items()) for row in messages
    } == expected


def test_multi_file_replay_preserves_first_delivery_per_ride(spark, feed, tmp_path):
    spark = derive_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    for landed in (3, 1, 4, 2):
        rides = (ride(str(max(i, 30)), tip_amount=landed + i / 100) for i in range(60))
        feed.load("bulk_rides", *rides, landed=landed)
    topic = MessageFiles(str(tmp_path / "topic"))
    publish_backfill(open_data(spark, feed.dir).table("bulk_rides"), topic)
    deduplicated_df = deduplicate_deliveries(
        parse_messages(topic.sent(spark), ["ride_id", "tip_amount"])
    ).drop("arrival")
    assert collect_sorted_rows(deduplicated_df) == [
        ("30", 1.0),
        *((str(i), 1 + i / 100) for i in range(31, 60)),
    ]
    assert topic.sent(spark).select("partition_id").distinct().count() > 4


def test_topic_is_read_without_staging_copy_by_default(feed, store):
    feed.send(ride("a"))
    load_topic(store, MessageFiles(feed.path("ride_messages")))
    assert {file.parent.name for file in Path(store.root).rglob("*.parquet")} == {
        "rides_raw"
    }


def test_kafka_options():
    # The broker address and credentials are dummy values.
    topic = KafkaTopic("broker.test:9093", "rides", "reader", 'pass"word')
    options = topic.read_options()
    assert options["kafka.sasl.jaas.config"].endswith(
        ' username="reader" password="pass\\"word";'
    )
    assert [
        options[key]
        for key in ("startingOffsets", "failOnDataLoss", "maxOffsetsPerTrigger")
    ] == [
        "earliest",
        "true",
        "10000",
    ]
    assert "word" not in repr(topic)
    assert (
        "kafka.security.protocol"
        not in KafkaTopic("broker.test:9092", "rides").write_options()
    )


def test_kafka_records_map_to_message_schema(spark):
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
    assert from_kafka_records(spark.createDataFrame([], schema)).schema == build_schema(
        MESSAGE_FIELDS
    )

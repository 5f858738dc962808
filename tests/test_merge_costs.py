"""Tests for the cost of writing and merging a batch, in shuffles, files and bytes."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import broadcast, concat, length, uuid

from kerbside.operators.changes import Precedence
from kerbside.plans import replay
from kerbside.plans.data import open_data
from kerbside.plans.gold import fact_rides, silver_to_gold
from kerbside.plans.replay import replay_quarantined_messages
from kerbside.plans.silver import stage_rides
from kerbside.session import derive_session
from kerbside.storage import tables
from kerbside.streaming.current_state import upsert_latest_rides
from kerbside.streaming.merge import (
    Flow,
    merge_deduplicated_batches,
    create_merge_session,
)
from tests.comparison import collect_sorted_rows
from tests.samples import MINUTES_PER_DAY, ride
from tests.test_plans import get_executed_plan
from tests.test_replay import make_repair_record


@pytest.fixture
def shuffles(monkeypatch):
    """Return a function that counts shuffles across all of a test's batch writes containing the given columns."""
    writes = []

    def spy_on(write):
        def wrapper(writer, *args, **options):
            writes.append(
                (
                    set(writer._df.columns),
                    get_executed_plan(writer._df).count("Exchange hashpartitioning"),
                )
            )
            write(writer, *args, **options)

        return wrapper

    for name in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name))
        )
    return lambda *required_columns: sum(
        count for columns, count in writes if columns.issuperset(required_columns)
    )


def test_streamed_appended_and_merged_tables_use_zstd_compression(spark, feed, store):
    feed.load("bulk_rides", ride("a"), ride(None))
    stage_rides(spark, feed.dir, store.root)
    fact_rides(spark, feed.dir, store.root)
    for table in ("tables/stg_rides", "tables/fact", "rejects/fact"):
        footers = map(pq.read_metadata, Path(store.root, table).rglob("*.parquet"))
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}


@pytest.mark.parametrize("files_per_task", [1, 10_000])
def test_hash_collisions_do_not_merge_keys_regardless_of_batch_staging(
    spark, feed, store, monkeypatch, files_per_task
):
    monkeypatch.setattr(tables, "MAX_FILES_PER_TASK", files_per_task)
    monkeypatch.setattr(
        tables.BucketedTable, "_hash", lambda table: length("ride_id").cast("long")
    )
    for day, ride_ids in ((30, "ab"), (10, "bc"), (20, "abd")):
        feed.send(
            *(ride(ride_id, total_fare=day) for ride_id in ride_ids),
            enqueued=day * MINUTES_PER_DAY,
        )
        fact_df = fact_rides(spark, feed.dir, store.root)
    assert collect_sorted_rows(fact_df.select("ride_id", "total_fare")) == [
        ("a", 20),
        ("b", 10),
        ("c", 10),
        ("d", 20),
    ]


def test_latest_rides_upsert_shuffles_once_per_batch_and_writes_one_file_per_bucket(
    spark, feed, store, shuffles, monkeypatch
):
    monkeypatch.setattr(tables.KeyedTable, "_bucket_count", lambda table, size: 3)
    feed.load("bulk_rides", *(ride(str(i), total_fare=1.0) for i in range(60)))
    feed.send(
        *(ride(str(i), total_fare=2.0) for i in range(30, 90)),
        ride(None),
        enqueued=400 * MINUTES_PER_DAY,
    )
    latest_df = upsert_latest_rides(spark, feed.dir, store.root)
    assert collect_sorted_rows(latest_df.groupBy("total_fare").count()) == [
        (1.0, 30),
        (2.0, 60),
    ]
    assert store.rejects("latest_rides").read().count() == 1
    assert shuffles("total_fare") == 2
    assert (
        len(list(Path(store.root).glob("tables/latest_rides/*/rows/*.parquet")))
        == 2 * 3
    )


def test_each_gold_table_shuffles_its_rows_once(
    spark, feed, store, shuffles, monkeypatch
):
    monkeypatch.setattr(tables.KeyedTable, "_bucket_count", lambda table, size: 3)
    feed.load("bulk_rides", ride("a"), ride("a"), ride(None))
    assert ("fact", 1, 1, 1) in collect_sorted_rows(
        silver_to_gold(spark, feed.dir, store.root)
    )
    for column in (
        "passenger_name",
        "driver_name",
        "license_plate",
        "is_card",
        "pickup_address",
        "total_fare",
    ):
        assert shuffles(column) == 1


def test_build_and_replay_each_shuffle_fact_rows_once(
    spark, feed, store, shuffles, monkeypatch
):
    monkeypatch.setattr(tables.KeyedTable, "_bucket_count", lambda table, size: 3)
    # The malformed payload and its repair are synthetic.
    feed.send(b"{", ride("good"))
    feed.add("message_repairs", [make_repair_record(1, 1, ride("mended"))])
    outcomes_df = replay_quarantined_messages(spark, feed.dir, store.root)
    assert collect_sorted_rows(outcomes_df.select("outcome", "added_to")) == [
        ("replayed", "dim_booking,fact")
    ]
    assert shuffles("total_fare", "per_mile") == 2


def test_large_batch_scales_up_shuffle_partitions_regardless_of_session_config(
    spark, store
):
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.minPartitionNum": "1",
    }
    session = derive_session(spark, settings)
    original_conf = session.conf.getAll
    source = tables.Store(create_merge_session(session), store.root).appended("source")
    plans = []
    df = session.range(250_000, numPartitions=1).select(
        "id", concat(*(uuid() for _ in range(8))).alias("text")
    )
    source.declare(df.schema)
    source.append(df, "large")
    (file,) = Path(source.path).rglob("*.parquet")
    assert pq.read_metadata(file).num_row_groups == 2

    def spy_stage(deduplicated_df, *_):
        plans.append(get_executed_plan(deduplicated_df))
        return deduplicated_df.limit(0)

    merge_deduplicated_batches(
        Flow(source.stream()),
        store,
        "rows",
        ["id"],
        Precedence("text"),
        lambda *_: None,
        spy_stage,
    )
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plans[0]) == ["8"]
    assert session.conf.getAll == original_conf


def test_replay_avoids_full_table_shuffle_when_keys_are_too_large_to_broadcast(
    spark, feed, store, monkeypatch
):
    # The malformed payload and its repair are synthetic.
    feed.send(b"{", ride("good"))
    feed.add("message_repairs", [make_repair_record(1, 1, ride("mended"))])
    session = derive_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data = open_data(session, feed.dir)
    store = tables.Store(session, store.root)
    plans = []
    original_differences = replay._differences
    original_materialize = replay.materialize

    def record_plan(df):
        plans.append(get_executed_plan(df))
        return df

    def broadcast_if_single_bigint_column(df):
        return broadcast(df) if [dtype for _, dtype in df.dtypes] == ["bigint"] else df

    monkeypatch.setattr(replay, "broadcast_if_small", broadcast_if_single_bigint_column)
    monkeypatch.setattr(
        replay, "_differences", lambda *args: record_plan(original_differences(*args))
    )
    monkeypatch.setattr(
        replay, "materialize", lambda df: original_materialize(record_plan(df))
    )
    replay.build_with_quarantine(store, data)
    replay.replay_repairs(store, data, data.table("message_repairs"))
    assert collect_sorted_rows(
        replay.describe_repairs(store).select("outcome", "added_to")
    ) == [("replayed", "dim_booking,fact")]
    assert len(plans) == 1 + 7
    for plan in plans:
        # The first FileScan in the plan reads the stored table.
        assert (
            "LeftSemi, BuildRight"
            in plan.partition("FileScan")[0].rpartition("Exchange hashpartitioning")[2]
        )


def test_reading_latest_rides_does_not_shuffle_with_auto_broadcast_disabled(
    spark, feed, store
):
    feed.load("bulk_rides", ride("a", total_fare=1.0), ride("b", total_fare=1.0))
    feed.send(ride("a", total_fare=2.0), enqueued=400 * MINUTES_PER_DAY)
    session = derive_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    latest_df = upsert_latest_rides(session, feed.dir, store.root)
    assert "Exchange hashpartitioning" not in get_executed_plan(latest_df)
    assert collect_sorted_rows(latest_df.select("ride_id", "total_fare")) == [
        ("a", 2.0),
        ("b", 1.0),
    ]


def test_whole_bucket_write_skips_sort(spark, feed, store, monkeypatch):
    feed.load("bulk_rides", ride("a", total_fare=1.0))
    feed.send(ride("a", total_fare=2.0), enqueued=400 * MINUTES_PER_DAY)
    original_write, plans = tables.write_bucketed, []

    def explain_and_write(df, path, columns, buckets, *args, **options):
        layout = f"USING parquet CLUSTERED BY (id) INTO {buckets} BUCKETS LOCATION '{store.root}/probe'"
        df.sparkSession.sql(f"CREATE TABLE probe (id BIGINT) {layout}")
        plans.append(
            df.sparkSession.sql(
                "EXPLAIN INSERT INTO probe SELECT id FROM range(9)"
            ).first()[0]
        )
        df.sparkSession.sql("DROP TABLE probe")
        original_write(df, path, columns, buckets, *args, **options)

    monkeypatch.setattr(tables, "write_bucketed", explain_and_write)
    assert collect_sorted_rows(
        upsert_latest_rides(spark, feed.dir, store.root).select("ride_id", "total_fare")
    ) == [("a", 2.0)]
    assert len(plans) == 2 and all(
        "WriteFiles" in plan and "Sort" not in plan for plan in plans
    )


@pytest.mark.parametrize(("least_bytes", "writes"), [(0, 1), (2**30, 2)])
def test_first_batch_is_compacted_only_if_its_files_are_small(
    spark, feed, store, monkeypatch, least_bytes, writes
):
    session = derive_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    save_calls = []
    original_save = DataFrameWriter.saveAsTable
    monkeypatch.setattr(
        DataFrameWriter,
        "saveAsTable",
        lambda *args, **options: save_calls.append(original_save(*args, **options)),
    )
    monkeypatch.setattr(tables.KeyedTable, "_bucket_count", lambda table, size: 3)
    monkeypatch.setattr(tables, "MIN_FILE_BYTES", least_bytes, raising=False)
    feed.load("bulk_rides", *(ride(str(i)) for i in range(60)), ride(None))
    fact_df = fact_rides(session, feed.dir, store.root)
    assert (fact_df.count(), len(save_calls), len(fact_df.inputFiles()) == 3) == (
        60,
        writes,
        writes == 2,
    )
    assert not list(Path(store.root).glob("tables/fact/_scratch*"))
    feed.send(*(ride(str(i)) for i in range(30, 90)), enqueued=400 * MINUTES_PER_DAY)
    assert (
        fact_rides(session, feed.dir, store.root).count(),
        store.rejects("fact").read().count(),
    ) == (90, 1)


def test_first_batch_crash_before_writing_rejects_causes_no_loss_or_duplicates(
    spark, feed, store, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("the process was lost")

    feed.load("bulk_rides", ride("a"), ride(None))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="was lost"):
        patch.setattr(tables.AppendTable, "append", simulate_crash)
        fact_rides(spark, feed.dir, store.root)
    assert (
        fact_rides(spark, feed.dir, store.root).count(),
        store.rejects("fact").read().count(),
    ) == (1, 1)

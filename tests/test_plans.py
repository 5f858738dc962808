"""Tests for the physical plan properties that determine whether jobs scale."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, udf

from kerbside.operators.changes import (
    CHANGE_TYPE_COLUMN,
    INSERT,
    Precedence,
    compute_upsert_changes,
    compute_deduplicated_upsert_changes,
)
from kerbside.operators.graph import page_rank, shortest_paths
from kerbside.operators.hot_keys import RepeatedJoin, join_lookup
from kerbside.operators.intervals import find_overlapping_pairs
from kerbside.operators.joins import Entry, wide_table
from kerbside.operators.windows import with_running_aggregates, with_key_totals
from kerbside.plans.data import open_data
from kerbside.plans.gold import star_ride_report
from kerbside.plans.silver import enrich
from kerbside.plans.star import DRIVERS
from kerbside.reports.demand import hourly_demand_and_surge
from kerbside.session import derive_session
from kerbside.storage import scratch
from kerbside.storage.scratch import materialize
from kerbside.storage.tables import Store
from kerbside.streaming.current_state import driver_history
from kerbside.streaming.merge import Flow
from kerbside.streaming.rides import REBOOKINGS
from tests.samples import add_messy_lookups, add_messy_rides, ride


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Return a session in which a few thousand rows exceed the broadcast and partition size thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.shuffle.partitions": "32",
    }
    return derive_session(spark, settings)


@pytest.fixture
def unaided(as_if_large, monkeypatch):
    """Return a session without AQE skew handling, with the hot key threshold lowered to a few hundred rows."""
    monkeypatch.setattr("kerbside.operators.joins.BROADCAST_BYTES", 8192)
    monkeypatch.setattr("kerbside.operators.hot_keys.PART_ROWS", 300)
    monkeypatch.setattr("kerbside.operators.hot_keys.JOIN_BUCKET_BYTES", 20_000)
    return derive_session(as_if_large, {"spark.sql.adaptive.enabled": "false"})


@pytest.fixture
def scratch_folders(monkeypatch) -> list[tuple[Path, int]]:
    """Record each scratch folder a test creates and how many are on disk at that point, including the new one."""
    created = []
    original_new_folder = scratch._new_folder

    def spy_new_folder(spark, label):
        folder = original_new_folder(spark, label)
        created.append(
            (
                Path(folder.path.removeprefix("file:")),
                1 + sum(path.exists() for path, _ in created),
            )
        )
        return folder

    monkeypatch.setattr(scratch, "_new_folder", spy_new_folder)
    return created


def get_max_partition_fraction(df) -> float:
    counts = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


def make_skewed_df(spark):
    return spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS key"
    )


def test_small_lookups_are_broadcast_without_shuffling_rides(spark, data_dir):
    data = open_data(spark, data_dir)
    plan = get_executed_plan(enrich(data.table("bulk_rides"), data.table))
    assert (
        plan.count("BroadcastHashJoin") == 6 and "Exchange hashpartitioning" not in plan
    )


def test_large_lookup_uses_skew_join_instead_of_broadcast(as_if_large, monkeypatch):
    monkeypatch.setattr("kerbside.operators.joins.BROADCAST_BYTES", 1024)
    lookup_df = materialize(
        as_if_large.range(5000).selectExpr("id AS key", "sha(string(id)) AS name")
    )
    tables = {"rows": make_skewed_df(as_if_large), "lookup": lookup_df}
    wide_df = wide_table(
        [Entry("rows", ["id"]), Entry("lookup", ["name"], ("rows.key", "key"))],
        tables.get,
    )
    assert wide_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_executed_plan(
        wide_df
    ) and "Broadcast" not in get_executed_plan(wide_df)


@pytest.mark.parametrize("key", ["key", "nullif(key, 0)"])
def test_lookup_join_distributes_hot_or_null_key_and_matches_plain_join(unaided, key):
    skewed_df = make_skewed_df(unaided).selectExpr("id", f"{key} AS key")
    lookup_df = materialize(
        unaided.range(4010).selectExpr("id % 4000 AS key", "sha(string(id)) AS name")
    )
    joined_df = join_lookup(skewed_df, lookup_df, ["key"])
    assert Counter(joined_df.collect()) == Counter(
        skewed_df.join(lookup_df, "key", "left").collect()
    )
    assert (
        "SortMergeJoin" in get_executed_plan(joined_df)
        and get_max_partition_fraction(joined_df) < 1 / 12
    )


def test_star_report_is_unchanged_when_dimensions_are_too_large_to_broadcast(
    spark, feed, monkeypatch
):
    add_messy_lookups(feed)
    add_messy_rides(feed, 0)
    expected = Counter(star_ride_report(spark, feed.dir).collect())
    monkeypatch.setattr("kerbside.operators.hot_keys.is_small", lambda lookup_df: False)
    monkeypatch.setattr("kerbside.operators.hot_keys.PART_ROWS", 2)
    assert expected and Counter(star_ride_report(spark, feed.dir).collect()) == expected


def test_repeated_join_shuffles_only_unbucketed_side_and_distributes_hot_key(unaided):
    edges_df = make_skewed_df(unaided)
    nodes_df = materialize(
        unaided.range(4000).selectExpr("id AS key", "sha(string(id)) AS name")
    )
    repeated_join = RepeatedJoin(edges_df, ["key"])
    for how in ("inner", "left"):
        joined_df = repeated_join.join(nodes_df, how)
        plan_before_scan, scan, _ = get_executed_plan(joined_df).partition(
            "Bucketed: true"
        )
        assert scan and "Exchange" not in plan_before_scan
        assert Counter(joined_df.collect()) == Counter(
            edges_df.join(nodes_df, "key", how).collect()
        )
        assert get_max_partition_fraction(joined_df) < 1 / 8


def test_report_parses_once_prunes_columns_and_deduplicates_before_shuffle(
    spark, data_dir
):
    plan = get_executed_plan(hourly_demand_and_surge(spark, data_dir))
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert "pickup_address" not in plan and "Python" not in plan
    assert plan.index("Exchange hashpartitioning(ride_id") < plan.index(
        "row_number(), 1, Partial"
    )


def assert_only_lookup_keys_are_shuffled(matched_df) -> None:
    """Assert that the stored table is not shuffled. As the join's left side, its exchange would precede its scan."""
    plan_before_scan, scan, plan_after_scan = get_executed_plan(matched_df).partition(
        "Bucketed: true"
    )
    assert (
        scan
        and "Exchange" not in plan_before_scan
        and "Broadcast" not in plan_after_scan
        and "payload" not in plan_before_scan
    )


@pytest.mark.parametrize("batch_keys", [20, 400_000])
def test_stored_table_is_not_shuffled_on_merge_or_read(as_if_large, store, batch_keys):
    initial_df = as_if_large.range(400_000).selectExpr(
        "id AS key", "0L AS step", "string(id) AS payload"
    )
    table = Store(as_if_large, store.root).keyed("rows", ["key"])
    precedence = Precedence("step")
    table.declare(initial_df.schema)
    table.apply(compute_upsert_changes(None, initial_df, ["key"], precedence), "first")
    for step, batch in enumerate(["second", "third"], 1):
        updates_df = initial_df.filter(f"key < {batch_keys}").withColumn(
            "step", expr(f"if(key < 10, {step}L, 0L)")
        )
        assert_only_lookup_keys_are_shuffled(
            table.finder(batch)(updates_df.select("key")).select("key", "step")
        )
        table.apply(
            compute_deduplicated_upsert_changes(
                table.finder(batch), updates_df, ["key"], precedence
            ),
            batch,
        )
        assert table.changes_of(batch).count() == 10
    assert "Exchange hashpartitioning" not in get_executed_plan(
        store.keyed("rows", ["key"]).read()
    )


def test_hot_key_versions_are_read_from_multiple_buckets_without_a_shuffle(
    as_if_large, store
):
    skewed_df = make_skewed_df(as_if_large)
    table = Store(as_if_large, store.root).keyed(
        "versions", ["key", "id"], found_by=["key"]
    )
    table.declare(skewed_df.schema)
    table.apply(skewed_df.withColumn(CHANGE_TYPE_COLUMN, lit(INSERT)), "first")
    matched_df = table.finder("second")(as_if_large.sql("SELECT 0 AS key"))
    assert_only_lookup_keys_are_shuffled(matched_df)
    assert matched_df.count() == skewed_df.filter("key = 0").count()
    assert get_max_partition_fraction(matched_df) <= 3 / min(
        as_if_large.sparkContext.defaultParallelism, 8
    )


def test_gold_table_reads_each_batch_once(spark, feed, store):
    feed.load("bulk_rides", ride("a"), ride("b", driver_id=None))
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_read(_):
        rows_read.add(1)
        return True

    stream = open_data(spark, feed.dir).backfill_stream(
        *DRIVERS.keys, *DRIVERS.attributes
    )
    DRIVERS.maintain(store, Flow(stream.filter(count_read("driver_id"))))
    assert (
        rows_read.value,
        DRIVERS.read(store).count(),
        store.rejects(DRIVERS.name).read().count(),
    ) == (2, 1, 1)


def test_driver_history_writes_one_scratch_table_per_batch(
    spark, feed, store, scratch_folders
):
    feed.load("bulk_rides", ride("a", 0), ride("b", 1000))
    feed.send(ride("c", 500))
    assert (
        driver_history(spark, feed.dir, store.root).count() == 3
        and len(scratch_folders) == 2
    )


def test_graph_algorithms_keep_at_most_two_iterations_on_disk(spark, scratch_folders):
    chain_df = spark.range(5, numPartitions=1).selectExpr(
        "id AS source", "id + 1 AS target", "1L AS weight", "1L AS cost"
    )
    assert shortest_paths(chain_df, spark.range(1).toDF("node")).count() == 6
    # Besides the iterations, the algorithm materializes its bucketed edges and their hot keys. Only the result is retained.
    assert (
        len(scratch_folders) > 8 and max(count for _, count in scratch_folders) == 2 + 2
    )
    assert sum(path.exists() for path, _ in scratch_folders) == 1
    scratch_folders.clear()
    # PageRank also materializes its named edges and its nodes.
    assert (
        page_rank(chain_df, iterations=5).count() == 6
        and max(count for _, count in scratch_folders) == 4 + 2
    )


def test_skewed_rebooking_and_overlap_joins_are_distributed_across_partitions(
    as_if_large, monkeypatch
):
    monkeypatch.setattr("kerbside.operators.joins.CROWD_ROWS", 50)
    rides_df = as_if_large.range(600).selectExpr(
        "id ride_id", "'desk' passenger_id", "timestamp_seconds(id) AS start"
    )
    bookings_df = rides_df.selectExpr(
        "*",
        "'hall' AS pickup_location_id",
        "2 AS ride_status_id",
        "start AS booking_timestamp",
    )
    trips_df = rides_df.withColumn("end", expr("start + INTERVAL 20 MINUTES"))
    assert (
        get_max_partition_fraction(REBOOKINGS.summarize(REBOOKINGS.assign(bookings_df)))
        < 1 / 8
    )
    assert (
        get_max_partition_fraction(
            find_overlapping_pairs(trips_df, ["passenger_id"], "ride_id")
        )
        < 1 / 8
    )


def test_window_aggregates_distribute_hot_key_across_partitions(
    as_if_large, monkeypatch
):
    monkeypatch.setattr("kerbside.operators.windows.SEGMENT_ROWS", 256)
    skewed_df = make_skewed_df(as_if_large)
    total = (F.sum, col("id"))
    running_totals_df = with_running_aggregates(
        skewed_df, ["key"], "id", {"total": total}
    )
    for result_df in (
        running_totals_df,
        with_key_totals(skewed_df, ["key"], "id", total=total),
    ):
        partition_sizes_df = result_df.groupBy(spark_partition_id()).agg(
            F.count("total").alias("rows")
        )
        assert partition_sizes_df.agg(F.max("rows")).first()[0] < 90_000 / 16

"""Tests for upserts and SCD Type 2 merges."""

from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.operators.changes import (
    Precedence,
    apply_changes,
    compute_scd2_changes,
    merge_scd2_history,
    compute_snapshot_changes,
    deduplicate_and_flag_rejects,
    upsert,
    compute_upsert_changes,
)
from kerbside.storage.scratch import materialize
from tests.comparison import collect_sorted_rows
from tests.samples import at, frame

_BATCHES = st.lists(
    st.lists(
        st.tuples(
            st.integers(0, 2), st.integers(0, 6), st.sampled_from(["x", "y", None])
        ),
        max_size=10,
    ),
    min_size=2,
    max_size=3,
)


def assign_arrival_order(batches, rng):
    """Append a unique, random arrival sequence number to each row, independent of its batch."""
    arrivals = iter(rng.sample(range(100), sum(map(len, batches))))
    return [[(*row, next(arrivals)) for row in batch] for batch in batches]


def versions(spark, rows):
    timestamped_rows = [
        (key, at(25 * step), value, arrival) for key, step, value, arrival in rows
    ]
    return frame(
        spark,
        timestamped_rows,
        "key INT, valid_from TIMESTAMP, value STRING, arrival INT",
    )


@settings(max_examples=5, deadline=None, database=None)
@given(_BATCHES, st.randoms(use_true_random=True))
def test_upsert_is_independent_of_batching(spark, batches, rng):
    batches = assign_arrival_order(batches, rng)
    target_df = None
    for batch in batches:
        source_df = frame(spark, batch, "key INT, step INT, value STRING, arrival INT")
        target_df = materialize(
            upsert(target_df, source_df, ["key"], Precedence("step", ["arrival"]))
        )
    rows_by_precedence = sorted(sum(batches, []), key=lambda row: (row[1], -row[3]))
    assert collect_sorted_rows(target_df) == sorted(
        {row[0]: row for row in rows_by_precedence}.values()
    )


@settings(max_examples=5, deadline=None, database=None)
@given(_BATCHES, st.randoms(use_true_random=True))
def test_scd2_merge_is_independent_of_batching(spark, batches, rng):
    batches, target_df = assign_arrival_order(batches, rng), None
    for batch in batches:
        target_df = materialize(
            merge_scd2_history(target_df, versions(spark, batch), ["key"], ["arrival"])
        )
    deduplicated_rows = sorted(
        {
            row[:2]: row for row in sorted(sum(batches, []), key=lambda row: -row[3])
        }.values()
    )
    expected = []
    for _, rows in groupby(deduplicated_rows, lambda row: row[0]):
        rows = [(key, at(25 * step), *rest) for key, step, *rest in rows]
        expected += [
            (*row, valid_to)
            for row, valid_to in zip(rows, [*(row[1] for row in rows[1:]), None])
        ]
    assert collect_sorted_rows(target_df) == expected


def test_upsert_keeps_existing_row_on_precedence_tie(spark):
    schema = "region STRING, id INT, version STRING, value STRING"
    target_df = frame(
        spark,
        [("n", 1, "b", "old"), ("n", 2, "b", "old"), ("s", 1, "b", "old")],
        schema,
    )
    source_df = frame(
        spark,
        [("n", 1, "b", "tie"), ("n", 2, "a", "stale"), ("s", 1, "c", None)],
        schema,
    )
    changes = compute_upsert_changes(
        target_df, source_df, ["region", "id"], Precedence("version")
    )
    assert collect_sorted_rows(changes) == [("s", 1, "c", None, "update")]


def test_upsert_ignores_stale_row_with_narrower_key_type(spark):
    target_df = frame(spark, [(1, 5)], "key BIGINT, step INT")
    source_df = frame(spark, [(1, 4)], "key INT, step INT")
    assert collect_sorted_rows(
        upsert(target_df, source_df, ["key"], Precedence("step"))
    ) == [(1, 5)]


def test_late_arriving_version_updates_only_the_interval_it_splits(spark):
    initial_df = versions(spark, [(1, 0, "a", 0), (1, 1, "b", 1), (1, 9, "d", 2)])
    target_df = merge_scd2_history(None, initial_df, ["key"], ["arrival"])
    changes = compute_scd2_changes(
        target_df,
        versions(spark, [(1, 5, "c", 3), (1, 9, "again", 4)]),
        ["key"],
        ["arrival"],
    )
    assert collect_sorted_rows(
        changes.select("value", "valid_from", "valid_to", "_change")
    ) == [
        ("b", at(25), at(125), "update"),
        ("c", at(125), at(225), "insert"),
    ]


def test_snapshot_changes_exclude_unchanged_rows(spark):
    target_df = frame(
        spark,
        [(None, None), (1, "same"), (2, "old"), (3, "gone")],
        "key INT, value STRING",
    )
    snapshot_df = frame(
        spark,
        [(None, None), (1, "same"), (2, None), (4, "new")],
        "key INT, value STRING",
    )
    changes = compute_snapshot_changes(target_df, snapshot_df, ["key"])
    assert collect_sorted_rows(changes) == [
        (2, None, "update"),
        (3, None, "delete"),
        (4, "new", "insert"),
    ]
    assert collect_sorted_rows(
        apply_changes(target_df, changes, ["key"])
    ) == collect_sorted_rows(snapshot_df)


def test_deduplicates_by_key_and_rejects_rows_with_null_key_or_sequence(spark):
    rows = [(1, 1, None), (1, 0, 5), (1, None, 1), (None, 1, 1), (None, 1, 1)]
    df = deduplicate_and_flag_rejects(
        frame(spark, rows, "key INT, step INT, value INT"), ["key"], Precedence("step")
    )
    assert collect_sorted_rows(df) == [
        (1, 1, None, False),
        *((*row, True) for row in rows[2:]),
    ]

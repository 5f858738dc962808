"""Test the skew-resistant window and interval operators against brute-force implementations."""

import random
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kerbside.operators.intervals import (
    compute_daily_peak_concurrency,
    merge_intervals,
    find_overlapping_pairs,
    with_incremental_coverage,
)
from kerbside.operators.windows import with_running_aggregates, with_key_totals
from kerbside.session import derive_session
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.samples import at, frame


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session with AQE partition coalescing disabled so small inputs stay in multiple partitions."""
    return derive_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


@pytest.fixture(autouse=True)
def short_segments(monkeypatch):
    monkeypatch.setattr("kerbside.operators.windows.SEGMENT_ROWS", 8)


@pytest.fixture(scope="module")
def spans():
    """Generate intervals in minutes, from one minute to several days long, many adjacent or sharing a start time."""
    rng = random.Random(1)
    starts = [rng.randrange(-600, 6000, 10) for _ in range(300)]
    durations = [1, 10, 10, 20, 60] * 10 + [1440, 5000]
    return [
        (span_id, rng.choice("aab"), start, start + rng.choice(durations))
        for span_id, start in enumerate(starts)
    ]


def make_intervals_df(spark, spans):
    rows = [
        (span_id, key, *(at(minute) for minute in bounds))
        for span_id, key, *bounds in spans
    ]
    return frame(spark, rows, "number INT, key STRING, start TIMESTAMP, end TIMESTAMP")


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_segmented_running_aggregates_match_native_window(spark, keys):
    df = spark.range(-200, 200).selectExpr(
        "id", "nullif(id * id % 3, 0) AS key", "nullif(hash(id) % 5, 0) AS value"
    )
    value = col("value")
    actual_df = with_running_aggregates(
        df, keys, "id", {"a": (F.sum, value)}, {"b": (F.min, value)}
    )
    over_prefix = f"OVER ({'PARTITION BY key' if keys else ''} ORDER BY id ROWS BETWEEN"
    expected_df = df.selectExpr(
        "*",
        f"sum(value) {over_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"min(value) {over_prefix} 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_salted_totals_match_native_window(spark):
    df = spark.range(2000).selectExpr("id", "least(id, 5) AS key")
    actual_df = with_key_totals(df, ["key"], "id", total=(F.sum, col("id")))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        df.selectExpr("key", "id", "sum(id) OVER (PARTITION BY key)")
    )


def test_merges_intervals_separated_by_exactly_max_gap(spark):
    bounds = [(0, 5), (35, 500), (100, 101), (520, 521), (552, 553)]
    intervals_df = make_intervals_df(
        spark, [(1, "a", start, end) for start, end in bounds]
    )
    merged_df = merge_intervals(
        intervals_df, ["key"], timedelta(minutes=30), ["number"]
    )
    assert collect_sorted_rows(merged_df) == [
        ("a", at(0), at(521), 4),
        ("a", at(552), at(553), 1),
    ]


def test_incremental_coverage_sums_to_total_covered_time(spark, spans):
    covered_micros = (
        with_incremental_coverage(make_intervals_df(spark, spans), ["key"], "cover")
        .agg(F.sum("cover"))
        .first()[0]
    )
    covered_minutes = {
        (key, minute) for _, key, start, end in spans for minute in range(start, end)
    }
    assert covered_micros == len(covered_minutes) * 60_000_000


def test_each_overlap_is_found_once(spark, spans):
    spans = [*spans, (300, "a", -(10**8), 10**9), (301, "a", 10, 10 + 1e-6 / 60)]
    pairs_df = find_overlapping_pairs(
        make_intervals_df(spark, spans), ["key"], "number"
    )
    actual_df = pairs_df.selectExpr(
        "least(earlier.number, later.number)", "greatest(earlier.number, later.number)"
    )
    expected = [
        (a[0], b[0])
        for a, b in combinations(spans, 2)
        if a[1] == b[1] and a[2] < b[3] and b[2] < a[3]
    ]
    assert collect_sorted_rows(actual_df) == expected


def test_daily_peak_concurrency_matches_per_minute_counts(spark, spans):
    spans = [*spans, (300, "c", 1400, 1440), (301, "d", 1439, 4321)]
    expected_peaks = {}
    for key in "abcd":
        key_spans = [span[2:] for span in spans if span[1] == key]
        for minute in range(-600, 11_000):
            concurrency, key_and_day = sum(
                start <= minute < end for start, end in key_spans
            ), (key, at(minute).date())
            if concurrency > expected_peaks.get(key_and_day, (0,))[0]:
                expected_peaks[key_and_day] = concurrency, at(minute)
    actual_df = compute_daily_peak_concurrency(make_intervals_df(spark, spans), ["key"])
    assert_same_rows(
        collect_sorted_rows(actual_df),
        [(*key_and_day, *peak) for key_and_day, peak in expected_peaks.items()],
    )

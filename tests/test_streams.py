"""Tests for how incremental jobs handle late, duplicate and malformed records across runs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbside.plans.data import open_data
from kerbside.plans.gold import dim_driver
from kerbside.plans.silver import stage_rides
from kerbside.quality.messages import CLEAN_TABLE, quarantine_ride_messages
from kerbside.reports.revenue import DAILY_CITY_REVENUE, daily_city_revenue
from kerbside.storage.tables import KeyedTable
from kerbside.streaming.current_state import upsert_current_passengers
from kerbside.streaming.ledger import post_revenue_ledger
from kerbside.streaming.people import stream_passenger_sessions
from kerbside.streaming.rides import stream_rebookings
from kerbside.streaming.run import for_each_batch
from kerbside.streaming.windows import (
    ClosingWindows,
    stream_city_demand,
    stream_closed_revenue_windows,
)
from tests.comparison import collect_sorted_rows
from tests.samples import MINUTES_PER_DAY, at, day, ride


def test_staging_fails_on_missing_backfill_column(spark, feed):
    (file,) = Path(feed.path("bulk_rides")).iterdir()
    pq.write_table(pq.read_table(file).drop_columns("tip_amount"), file)
    with pytest.raises(ValueError, match="tip_amount"):
        stage_rides(spark, feed.dir)


def test_missing_source_file_raises_only_if_unprocessed(spark, feed, store):
    def run_stream(batch_handler):
        for_each_batch(
            open_data(spark, feed.dir).delivery_stream("ride_id"),
            store.progress("rides"),
            batch_handler,
        )

    for i in range(2):
        processed_file = feed.send(ride(str(i)))
        run_stream(lambda df, batch: None)
    Path(processed_file).unlink()
    unprocessed_file = feed.add("bulk_rides", [ride("lost")])
    with pytest.raises(Exception, match="division by zero"):
        run_stream(lambda df, batch: 1 / 0)
    Path(unprocessed_file).unlink()
    with pytest.raises(FileNotFoundError, match=Path(unprocessed_file).name):
        run_stream(lambda df, batch: None)


def test_ratings_are_truncated_toward_zero(spark, feed):
    ratings = [4.9, -1.5, 2.0**63, -1e30, None]
    feed.load(
        "bulk_rides", *(ride(str(i), rating=rating) for i, rating in enumerate(ratings))
    )
    assert [row[-1] for row in collect_sorted_rows(stage_rides(spark, feed.dir))] == [
        4,
        -1,
        None,
        None,
        None,
    ]


def test_changes_with_null_key_or_sequence_are_written_to_rejects(spark, feed, store):
    feed.load(
        "bulk_rides",
        ride("1", 10, passenger_name="newest"),
        ride("2", passenger_id=None),
    )
    feed.send(
        ride("3", 5, passenger_name="older"),
        ride("4", booking_timestamp="soon"),
        enqueued=20,
    )
    for _ in range(2):
        assert collect_sorted_rows(
            upsert_current_passengers(spark, feed.dir, store.root)
        ) == [("p", "newest", None, None, at(10))]
        assert store.rejects("current_passengers").read().count() == 2


def test_each_message_is_accepted_or_quarantined_exactly_once(spark, feed, store):
    # The malformed payloads are synthetic.
    timestamp_field = b'"booking_timestamp": "2025-03-09T00:00:00"'
    feed.send(
        ride("good", extra=[1]),
        b'{"ride_id": 1, "ride_id": "mended", ' + timestamp_field + b"}",
        None,
        b" ",
    )
    quarantine_ride_messages(spark, feed.dir, store.root)
    feed.send(
        ride("a", duration_minutes=2**63),
        ride(None, rating=True),
        ride(None),
        ride("b", booking_timestamp=""),
    )
    feed.send(b'{"ride_id": "x", ' + timestamp_field + b"},null]} garbage")
    *reasons, trailing_garbage_reason = [
        row[2]
        for row in collect_sorted_rows(
            quarantine_ride_messages(spark, feed.dir, store.root)
        )
    ]
    assert trailing_garbage_reason == "not_an_object"
    assert reasons == [
        "empty",
        "not_an_object",
        "wrong_type",
        "wrong_type",
        "no_ride_id",
        "bad_booking_time",
    ]
    assert collect_sorted_rows(
        store.appended(CLEAN_TABLE).read().select("ride_id")
    ) == [("good",), ("mended",)]


def test_late_booking_merges_two_existing_sessions(spark, feed, store):
    feed.send(ride("1", 0), ride("2", 60), ride("3", 91))
    assert stream_passenger_sessions(spark, feed.dir, store.root).count() == 3
    feed.send(ride("4", 30), ride("1", 0), enqueued=MINUTES_PER_DAY)
    assert collect_sorted_rows(
        stream_passenger_sessions(spark, feed.dir, store.root)
    ) == [
        ("p", at(0), at(60), 3),
        ("p", at(91), at(91), 1),
    ]


def test_late_rebooking_replaces_unmatched_row(spark, feed, store):
    feed.send(ride("cancelled", 14, ride_status_id=2))
    assert collect_sorted_rows(stream_rebookings(spark, feed.dir, store.root)) == [
        ("cancelled", None, "p", None)
    ]
    feed.send(
        ride("at once", 14),
        ride("in time", 29),
        ride("too late", 29.001),
        enqueued=30 * MINUTES_PER_DAY,
    )
    assert collect_sorted_rows(stream_rebookings(spark, feed.dir, store.root)) == [
        ("cancelled", "in time", "p", 900.0)
    ]


def test_update_rewrites_only_affected_dates(spark, feed, store):
    feed.load(
        "bulk_rides",
        *(
            ride(str(day_offset), day_offset * MINUTES_PER_DAY)
            for day_offset in range(5)
        )
    )
    feed.send(
        ride("late", 2 * MINUTES_PER_DAY),
        ride("0", 3 * MINUTES_PER_DAY),
        enqueued=20 * MINUTES_PER_DAY,
    )
    assert [
        row[2]
        for row in collect_sorted_rows(daily_city_revenue(spark, feed.dir, store.root))
    ] == [1, 1, 2, 1, 1]
    table = store.keyed(DAILY_CITY_REVENUE.name, DAILY_CITY_REVENUE.keys)
    changes_df = table.changes_of("daily_city_revenue-00000000-updates")
    assert collect_sorted_rows(changes_df.select("booking_date")) == [(day(2),)]


def test_late_ride_restatement_reads_only_its_date_partition(spark, feed, store):
    feed.load(
        "bulk_rides",
        *(
            ride(str(day_offset), day_offset * MINUTES_PER_DAY)
            for day_offset in range(5)
        )
    )
    daily_city_revenue(spark, feed.dir, store.root)
    files = sorted(Path(store.root).glob("tables/*_members/*/rows/*/*.parquet"))
    assert len(files) == 5
    # Corrupt the other date partitions so that reading them would fail the test.
    for file in files[:2] + files[3:]:
        file.write_bytes(b"not Parquet")
    feed.send(ride("late", 2 * MINUTES_PER_DAY), enqueued=20 * MINUTES_PER_DAY)
    assert [
        row[2]
        for row in collect_sorted_rows(daily_city_revenue(spark, feed.dir, store.root))
    ] == [1, 1, 2, 1, 1]
    assert len(list(Path(store.root).glob("progress/*/offsets"))) == 1


def test_window_is_emitted_once_and_late_rides_go_to_side_output(spark, feed, store):
    feed.send(
        ride("a", 1),
        ride("far future", 9000, pickup_city_id=2),
        ride("b", 2, ride_status_id=2),
        enqueued=3,
    )
    feed.send(ride("c", 7.9), ride("just in time", 4), enqueued=8)
    assert stream_closed_revenue_windows(spark, feed.dir, store.root).count() == 0
    feed.send(ride("d", 8), ride("late", 4), enqueued=9)
    emitted_rows = collect_sorted_rows(
        stream_closed_revenue_windows(spark, feed.dir, store.root)
    )
    feed.send(
        ride("a", 1),
        ride("later", 0),
        ride("no time", booking_timestamp=None),
        enqueued=60,
    )
    assert emitted_rows == [(at(0), at(5), 1, 3, 2, 20.0)]
    assert (
        collect_sorted_rows(stream_closed_revenue_windows(spark, feed.dir, store.root))
        == emitted_rows
    )
    windows = ClosingWindows(store)
    diverted_df = windows.diverted.read().select("ride_id", "reason")
    assert collect_sorted_rows(diverted_df) == [
        ("late", "late"),
        ("later", "late"),
        ("no time", "untimed"),
    ]
    assert collect_sorted_rows(
        windows.open.read().select("window_start", "ride_count")
    ) == [(at(5), 2), (at(9000), 1)]

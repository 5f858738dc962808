"""Tests for replaying repaired messages. Malformed payloads and their repairs are synthetic."""

import json
from pathlib import Path

import pytest

from kerbside.plans import replay, star
from kerbside.plans.data import open_data
from kerbside.plans.lake import STAGING_TABLE
from kerbside.storage import tables
from tests.comparison import collect_sorted_rows
from tests.samples import at, ride


def make_repair_record(
    repair_id: int, offset: int, payload: dict | None, repaired: float = 0
) -> dict:
    position = {"partition_id": 0, "message_offset": offset}
    value = payload and json.dumps(payload)
    return {
        "repair_id": repair_id,
        **position,
        "repaired_at": at(repaired),
        "repaired_value": value,
    }


def test_replay_preserves_message_order_after_failure_and_is_idempotent(
    spark, feed, store, monkeypatch
):
    feed.load(
        "map_cities",
        (2, "old", None, None, str(at(0))),
        (2, "new", None, None, str(at(9))),
    )
    feed.send(b"{", b"{", b"{", b"{", b"{", ride("good", passenger_name="later"))
    other_city_ride = ride("new", pickup_city_id=2, payment_method_id=2)
    repairs = [
        make_repair_record(9, 1, None, repaired=-1),
        make_repair_record(1, 1, None),
        make_repair_record(2, 1, ride("good", passenger_name="earlier", total_fare=7)),
        make_repair_record(3, 2, other_city_ride),
        make_repair_record(4, 3, other_city_ride),
        make_repair_record(5, 4, ride("untimed", booking_timestamp=None)),
        make_repair_record(6, 6, ride("was sound")),
        make_repair_record(7, 99, ride("unknown message")),
    ]
    feed.add("message_repairs", repairs)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(replay, "_effects", lambda *_: 1 / 0)
        replay.replay_quarantined_messages(spark, feed.dir, store.root)

    data = open_data(spark, feed.dir)
    replay.replay_repairs(store, data, data.table(replay.REPAIRS))
    assert [row[1:] for row in collect_sorted_rows(replay.describe_repairs(store))] == [
        (1, 2, "replayed", "good", 1, "", "dim_passenger,fact"),
        (2, 3, "replayed", "new", 2, "dim_booking,dim_location,dim_payment,fact", ""),
        (3, 4, "replayed", "new", 2, "", ""),
        (4, 5, "still_bad", None, 0, "", ""),
        (5, None, "unrepaired", None, 0, "", ""),
    ]
    assert collect_sorted_rows(
        star.FACT.read(store).select("ride_id", "total_fare")
    ) == [("good", 7.0), ("new", 10.0)]
    assert collect_sorted_rows(star.PASSENGERS.read(store)) == [
        ("p", "earlier", None, None)
    ]
    assert (
        store.appended(STAGING_TABLE).read().count(),
        store.rejects("dim_location").read().count(),
    ) == (4, 2)

    files_before = set(Path(store.root).rglob("*"))
    replay.replay_repairs(store, data, data.table(replay.REPAIRS))
    assert set(Path(store.root).rglob("*")) == files_before


def test_replay_does_not_scan_existing_wide_table_rows(spark, feed, store, work):
    feed.load("bulk_rides", *[ride("often")] * 2000)
    feed.send(b"{")
    feed.add("message_repairs", [make_repair_record(1, 1, ride("mended"))])
    data = open_data(spark, feed.dir)
    replay.build_with_quarantine(store, data)
    with work() as metrics:
        replay.replay_repairs(store, data, data.table(replay.REPAIRS))
    assert collect_sorted_rows(replay.describe_repairs(store)) == [
        (0, 1, 1, "replayed", "mended", 1, "dim_booking,fact", "")
    ]
    assert 0 < metrics.rows_read < 2000


def test_replay_reports_exact_changes_with_null_keys_duplicates_and_compaction(
    spark, feed, store, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LIVE_FOLDERS", 1)
    feed.send(
        b"{",
        b"{",
        b"{",
        b"{",
        ride("good"),
        ride("other", driver_id="e", driver_name="named"),
    )
    payloads = [
        ride("good"),
        ride("keyless", passenger_id=None, payment_method_id=None),
        ride("other", driver_id="e"),
    ]
    repairs = [
        make_repair_record(offset, offset, payload)
        for offset, payload in enumerate([*payloads, payloads[1]], 1)
    ]
    feed.add("message_repairs", repairs * 2)
    outcomes_df = replay.replay_quarantined_messages(spark, feed.dir, store.root)
    assert collect_sorted_rows(
        outcomes_df.select("message_offset", "wide_rows", "added_to", "changed_in")
    ) == [
        (1, 1, "", ""),
        (2, 1, "dim_booking", ""),
        (3, 1, "", "dim_driver"),
        (4, 1, "", ""),
    ]

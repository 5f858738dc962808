"""Tests for data quality checks against hand-computed results. Malformed payloads are synthetic."""

from kerbside.quality.consistency import (
    fact_grain_conflicts,
    reconcile_backfill_with_topic,
    stale_dimension_values,
)
from kerbside.quality.lookups import lookup_fanout_report, orphan_lookup_keys
from kerbside.quality.messages import (
    late_message_audit,
    payload_field_drift,
    topic_offset_gaps,
)
from kerbside.quality.profile import profile_staged_columns
from kerbside.quality.rules import audit_fares, validate_ride_rules
from tests.comparison import collect_sorted_rows
from tests.samples import MINUTES_PER_DAY, at, day, ride, make_completed_ride


def test_rules_use_inclusive_bounds_and_skip_rows_with_null_inputs(spark, feed):
    coords = {
        "pickup_latitude": 90,
        "pickup_longitude": -180,
        "dropoff_latitude": 0,
        "dropoff_longitude": 0,
    }
    feed.send(
        make_completed_ride(
            "a", 1, 6, booked=0, duration_minutes=5, rating=5.9, **coords
        ),
        make_completed_ride(
            "a",
            10,
            130,
            booked=0,
            duration_minutes=120,
            rating=0.9,
            **coords | {"dropoff_longitude": 180.1},
        ),
        make_completed_ride(
            "b", 10.001, 131, booked=0, duration_minutes=121, pickup_latitude=99
        ),
        None,
    )
    counts = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(validate_ride_rules(spark, feed.dir))
    }
    assert len(counts) == 18 and counts["backfill", "rating"] == (0, 0, 0)
    assert [
        counts["topic", rule] for rule in ("lead_time", "trip_time", "duration_minutes")
    ] == [(2, 1, 1)] * 3
    assert [counts["topic", rule] for rule in ("rating", "coordinates")] == [
        (1, 1, 2)
    ] * 2


def test_fare_audit_tolerance_is_one_cent_at_any_magnitude(spark, feed):
    feed.send(
        ride(
            "a cent",
            distance_miles=1.5,
            distance_fare=2.62,
            duration_minutes=10,
            time_fare=3.511,
        ),
        ride("a cent", distance_miles=1.5, distance_fare=99),
        ride(
            "huge",
            base_fare=2.5,
            distance_fare=1e20,
            time_fare=-1e20,
            surge_multiplier=2,
            subtotal=0,
        ),
        ride("tiny", subtotal=0.02, tip_amount=-0.01, total_fare=-1e-30),
    )
    assert collect_sorted_rows(audit_fares(spark, feed.dir)) == [
        ("a cent", "time_fare", 3.511, 3.5),
        ("huge", "subtotal", 0.0, 5.0),
        ("tiny", "total_fare", -1e-30, 0.01),
    ]


def test_offset_gaps_are_detected_per_partition(spark, feed):
    positions = [
        (0, 7, 5),
        (0, 8, 9),
        (0, 10, 1),
        (0, 90_000, 2),
        (1, 9, 0),
        (2, 4095, 0),
        (2, 4096, 0),
    ]
    messages = [
        feed.message(None, enqueued, partition) | {"message_offset": offset}
        for partition, offset, enqueued in positions
    ]
    feed.add("ride_messages", messages)
    assert collect_sorted_rows(topic_offset_gaps(spark, feed.dir)) == [
        (0, 9, 9, 1, at(9), at(1)),
        (0, 11, 89_999, 89_989, at(1), at(2)),
    ]


def test_message_is_late_when_over_three_minutes_behind_its_partition(spark, feed):
    feed.send(ride("a", 10), ride("b", 7), None)
    feed.add(
        "ride_messages",
        [
            feed.message(ride(None, 6.5), MINUTES_PER_DAY, skip=50_000),
            feed.message(ride("c", 0), MINUTES_PER_DAY, 1),
        ],
    )
    assert collect_sorted_rows(late_message_audit(spark, feed.dir)) == [
        (0, day(0), 3, 1, 0, None, 0.0),
        (0, day(1), 1, 0, 1, 210.0, 10.0),
        (1, day(1), 1, 0, 0, None, 0.0),
    ]


def test_field_drift_uses_last_duplicate_key_and_only_valid_json_objects(spark, feed):
    feed.send(
        b'{"rating": 1, "rating": "1", "Rating": {"rating": 2}}',
        b'{"rating": 1},null]} garbage',
        enqueued=1,
    )
    feed.send(b'{"rating": "x"}', b'{"rating": null}', b"{}", b"[]", enqueued=2)
    assert [
        row
        for row in collect_sorted_rows(payload_field_drift(spark, feed.dir))
        if row[0].lower() == "rating"
    ] == [
        ("Rating", "object", False, 1, at(1), at(1)),
        ("rating", "missing", True, 1, at(2), at(2)),
        ("rating", "null", True, 1, at(2), at(2)),
        ("rating", "string", True, 2, at(1), at(2)),
    ]


def test_profile_compares_exact_values_and_measures_length_in_code_points(spark, feed):
    feed.send(
        ride("😀é", rating=4.2),
        ride("a", rating=4.9),
        ride("A"),
        ride("A"),
        ride(""),
        None,
    )
    profile = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(profile_staged_columns(spark, feed.dir))
    }
    assert profile["topic", "ride_id"] == (6, 1, 4, 2, 2) and profile[
        "topic", "rating"
    ] == (6, 4, 1, 2, None)
    assert profile["topic", "driver_name"] == (6, 6, 0, 0, None)
    assert profile["backfill", "ride_id"] == (0, 0, 0, 0, None)


def test_key_is_orphaned_until_first_lookup_row_lands(spark, feed):
    feed.load("map_cities", (1, None), (1, "again"), landed=10)
    for enqueued in (8, 9, 10):
        feed.send({"pickup_city_id": 1, "dropoff_city_id": 7}, enqueued=enqueued)
    assert collect_sorted_rows(orphan_lookup_keys(spark, feed.dir)) == [
        ("dropoff_city_id", 7, None, 3, at(8), at(10)),
        ("pickup_city_id", 1, at(10), 2, at(8), at(9)),
    ]


def test_join_fanout_multiplies_across_lookups(spark, feed):
    feed.load("map_cities", (1, "same"), (1, "same"))
    feed.load(
        "map_payment_methods", (1, "a"), (1, "b"), (1, "c"), (None, "d"), (None, "e")
    )
    feed.send(
        ride("a"),
        ride("a", total_fare=None),
        {"dropoff_city_id": 1},
        ride("b", payment_method_id=9),
    )
    assert collect_sorted_rows(lookup_fanout_report(spark, feed.dir)) == [
        (1, 1, 0, 0.0),
        (2, 1, 1, 10.0),
        (6, 2, 10, 50.0),
    ]


def test_reconciliation_compares_first_staged_delivery_per_source(spark, feed):
    feed.load(
        "bulk_rides",
        ride("same", rating=4.1),
        ride("differs", tip_amount=1.0),
        ride("filed"),
        ride(None),
    )
    matching_ride = ride(
        "same", rating=4.9, booking_timestamp="2025-03-09T01:00:00+01:00"
    )
    feed.send(
        matching_ride,
        ride("same", 5),
        ride("differs", driver_id="D"),
        ride("sent"),
        None,
    )
    assert collect_sorted_rows(reconcile_backfill_with_topic(spark, feed.dir)) == [
        ("differs", 1, 1, "different", "driver_id,tip_amount"),
        ("filed", 1, 0, "backfill_only", None),
        ("same", 1, 2, "same", ""),
        ("sent", 0, 1, "topic_only", None),
    ]


def test_stale_dimension_check_compares_only_first_and_last_delivery(spark, feed):
    feed.send(ride("3", passenger_name="Ash", vehicle_color="red "), enqueued=9)
    feed.send(
        ride("1", passenger_name="Ash", driver_name="Bo", vehicle_color="red"),
        ride("2", passenger_name="Cy"),
    )
    assert collect_sorted_rows(stale_dimension_values(spark, feed.dir)) == [
        ("dim_driver", "d", "driver_name", "Bo", None, at(9)),
        ("dim_vehicle", "v", "vehicle_color", "red", "red ", at(9)),
    ]


def test_fact_grain_check_reports_dropped_and_duplicated_rides(spark, feed):
    feed.send(
        ride("lost", driver_id=None),
        ride("fine"),
        ride("fine", total_fare=99),
        ride("fine", vehicle_id=None),
    )
    feed.send(
        ride("twice", driver_id=None, total_fare=None),
        ride("twice"),
        ride("twice", total_fare=99),
    )
    feed.send(ride("twice", payment_method_id=2, total_fare=5))
    assert collect_sorted_rows(fact_grain_conflicts(spark, feed.dir)) == [
        ("lost", "lost", 0, 10.0, 0.0),
        ("twice", "multiplied", 2, None, 15.0),
    ]

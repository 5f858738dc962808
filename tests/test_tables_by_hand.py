"""Test snapshots, dimensions and streaming tables against hand-computed results. Malformed payloads are synthetic."""

from kerbside.plans.gold import dim_payment, dim_vehicle
from kerbside.plans.snapshots import first_ride_deliveries, union_rides_batch
from kerbside.streaming import rides
from kerbside.streaming.ledger import post_revenue_ledger
from kerbside.streaming.people import stream_driver_state
from kerbside.streaming.windows import stream_city_demand, stream_sliding_surge
from tests.comparison import collect_sorted_rows
from tests.samples import MINUTES_PER_DAY, at, ride


def test_dim_vehicle_keeps_first_record_with_earliest_lookup_values(spark, feed):
    feed.load("map_vehicle_types", (1, "later"), landed=5)
    feed.load("map_vehicle_types", (1, "first"), (1, "second"))
    feed.send(
        ride("b", vehicle_color="filled in"), ride("c", vehicle_id=None), enqueued=1
    )
    feed.send(ride(None, vehicle_make_id=9, vehicle_model="Zen "))
    assert collect_sorted_rows(dim_vehicle(spark, feed.dir)) == [
        ("v", 9, 1, "Zen ", None, None, None, "first")
    ]


def test_dim_payment_keeps_only_used_methods_and_records_all_rejects(
    spark, feed, store
):
    feed.load(
        "map_payment_methods",
        (1, None, True, None),
        (1, "Card", True, True),
        (2, "Unused", False, False),
    )
    feed.send(ride(None), ride("a", payment_method_id=9), None, None)
    assert collect_sorted_rows(dim_payment(spark, feed.dir, store.root)) == [
        (1, None, True, None),
        (9, None, None, None),
    ]
    assert store.rejects("dim_payment").read().count() == 2


def test_union_preserves_duplicates_fractional_ratings_and_malformed_messages(
    spark, feed
):
    feed.load("bulk_rides", ride("a", rating=4.5))
    feed.send(
        ride("a", rating="4", booking_timestamp="soon"),
        b'{"ride_id":"x"},null]} garbage',
    )
    actual_df = union_rides_batch(spark, feed.dir).select(
        "ride_id", "booking_timestamp", "rating"
    )
    assert collect_sorted_rows(actual_df) == [
        ("a", at(0), 4.5),
        ("a", None, None),
        (None, None, None),
    ]


def test_first_delivery_tiebreak_prefers_backfill_then_lowest_partition(spark, feed):
    feed.send(ride("a", tip_amount=1), ride("b", tip_amount=2), ride(None), partition=1)
    feed.send(ride("b", tip_amount=3), ride("B", tip_amount=4))
    feed.load("bulk_rides", ride("a"), ride("a", tip_amount=5.0))
    actual_df = first_ride_deliveries(spark, feed.dir).select(
        "ride_id", "tip_amount", "route", "delivery_count"
    )
    assert collect_sorted_rows(actual_df) == [
        ("B", 4.0, "topic", 1),
        ("a", None, "backfill", 3),
        ("b", 3.0, "topic", 2),
    ]


def test_dedup_drops_duplicates_weeks_later_and_treats_null_ids_as_equal(
    spark, feed, store
):
    feed.send(b"{cut", ride(None), ride("a"))
    rides.stream_dedup_rides(spark, feed.dir, store.root)
    feed.send(
        ride("a", total_fare=99),
        None,
        ride("old", -40 * MINUTES_PER_DAY),
        enqueued=30 * MINUTES_PER_DAY,
    )
    assert collect_sorted_rows(
        rides.stream_dedup_rides(spark, feed.dir, store.root)
    ) == [
        ("a", 0, 3, at(0), at(0), "p", 10.0),
        ("old", 0, 6, at(30 * MINUTES_PER_DAY), at(-40 * MINUTES_PER_DAY), "p", 10.0),
        (None, 0, 1, at(0), None, None, None),
    ]


def test_enrichment_uses_latest_lookup_row_as_of_enqueue_time(spark, feed):
    feed.load("map_cities", (1, "first", None, "North"), (1, "second"), landed=5)
    feed.load("map_cities", (1, "third", None, "South"), landed=7)
    for enqueued in (4, 5, 7):
        feed.send(ride("a"), enqueued=enqueued)
    actual_df = rides.stream_enrich_on_arrival(spark, feed.dir).select(
        "message_offset", "pickup_city", "region"
    )
    assert collect_sorted_rows(actual_df) == [
        (1, None, None),
        (2, "second", None),
        (3, "third", "South"),
    ]


def test_sustained_surge_requires_three_rides_and_high_surge_majority(spark, feed):
    surges = [(0, 1.5), (14, 2.0), (15, 1.0), (45, 1.0), (0, None)]
    feed.send(
        *(
            ride(str(i), booked, surge_multiplier=surge)
            for i, (booked, surge) in enumerate(surges)
        )
    )
    assert [
        (row[0], *row[2:])
        for row in collect_sorted_rows(stream_sliding_surge(spark, feed.dir))
    ] == [
        (at(-45), 2, 1.75, 2.0, False),
        (at(-30), 3, 1.5, 2.0, True),
        (at(-15), 3, 1.5, 2.0, True),
        (at(0), 4, 1.375, 2.0, False),
        (at(15), 2, 1.0, 1.0, False),
        (at(30), 1, 1.0, 1.0, False),
        (at(45), 1, 1.0, 1.0, False),
    ]


def test_late_arriving_ride_updates_cancellation_streak(spark, feed, store):
    feed.send(
        ride("a", 0, dropoff_location_id="x"),
        *(ride(ride_id, 5, ride_status_id=2) for ride_id in "bde")
    )
    assert collect_sorted_rows(stream_driver_state(spark, feed.dir, store.root)) == [
        ("d", 4, 10.0, "e", at(5), "x", 3)
    ]
    feed.send(ride("c", 5, ride_status_id=None), enqueued=MINUTES_PER_DAY)
    assert collect_sorted_rows(stream_driver_state(spark, feed.dir, store.root)) == [
        ("d", 5, 10.0, "e", at(5), "x", 2)
    ]


def test_city_demand_stores_state_per_ride_not_per_message(spark, feed, store):
    feed.send(
        *[ride("a", 4.99)] * 50,
        ride("a", 5),
        ride("b", 5, pickup_city_id=None),
        ride(None)
    )
    assert collect_sorted_rows(stream_city_demand(spark, feed.dir, store.root)) == [
        (at(0), 1, 50, 1),
        (at(5), 1, 1, 1),
        (at(5), None, 1, 1),
    ]
    assert (
        store.keyed("city_demand_rides", ["window_start", "pickup_city_id", "ride_id"])
        .read()
        .count()
        == 3
    )


def test_driver_vehicle_pairs_are_distinct_and_preview_covers_each_partition(
    spark, feed
):
    feed.send(
        ride("a"),
        ride("b"),
        ride("c", vehicle_id="V"),
        ride("d", driver_id=None),
        b"\xff",
        None,
    )
    feed.send(b"other", partition=1)
    assert collect_sorted_rows(rides.stream_driver_vehicle_pairs(spark, feed.dir)) == [
        ("d", "V"),
        ("d", "v"),
    ]
    latest_messages = collect_sorted_rows(
        rides.preview_ride_topic(spark, feed.dir, rows=2)
    )
    assert latest_messages == [
        (0, 5, at(0), "�"),
        (0, 6, at(0), None),
        (1, 7, at(0), "other"),
    ]


def test_corrections_reverse_previous_charge_across_runs(spark, feed, store):
    feed.load(
        "bulk_rides",
        ride("a"),
        ride("a", tip_amount=1.0),
        ride("b", ride_status_id=2),
        ride(None),
    )
    post_revenue_ledger(spark, feed.dir, store.root)
    feed.send(
        ride("a", payment_method_id=None),
        ride("a", total_fare=None),
        ride("b", total_fare=-3),
        enqueued=MINUTES_PER_DAY,
    )
    assert collect_sorted_rows(post_revenue_ledger(spark, feed.dir, store.root)) == [
        ("a", 1, "charge", at(0), 1, 10.0),
        ("a", 3, "charge", at(MINUTES_PER_DAY), None, 10.0),
        ("a", 3, "reversal", at(MINUTES_PER_DAY), 1, -10.0),
        ("a", 4, "reversal", at(MINUTES_PER_DAY), None, -10.0),
        ("b", 2, "charge", at(MINUTES_PER_DAY), 1, -3.0),
    ]

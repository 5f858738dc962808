"""Tests for reports against hand-computed results. Day 0 is a Sunday."""

import math
from datetime import date
from decimal import Decimal

from kerbside.reports import demand, fleet, passengers, places, revenue
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.samples import MINUTES_PER_DAY, at, day, ride, make_completed_ride


def test_region_revenue_uses_version_effective_at_booking_time(spark, feed):
    feed.load(
        "map_cities",
        (1, "A", None, "old", str(at(10))),
        (1, "A", None, "new", str(at(20))),
        landed=99,
    )
    feed.send(*(ride(str(booked), booked) for booked in (9, 10, 19, 20)))
    feed.send(ride("nowhere", pickup_city_id=None, total_fare=None))
    assert [
        row[1:]
        for row in collect_sorted_rows(
            revenue.region_revenue_as_booked(spark, feed.dir)
        )
    ] == [
        ("new", "new", 1, 10.0),
        ("old", "new", 2, 20.0),
        (None, "new", 1, 10.0),
        (None, None, 1, 0.0),
    ]


def test_payment_and_vehicle_mix_distinguishes_null_ids_from_subtotal_rows(spark, feed):
    feed.send(
        ride("a", tip_amount=1, subtotal=4),
        ride("b", tip_amount=3, subtotal=0, payment_method_id=None),
    )
    feed.send(ride("c", subtotal=6), ride("d", ride_status_id=2))
    assert collect_sorted_rows(revenue.payment_and_vehicle_mix(spark, feed.dir)) == [
        ("both", 1, 1, 2, 1, 20.0, 0.25),
        ("both", None, 1, 1, 1, 10.0, None),
        ("none", None, None, 3, 2, 30.0, 0.25),
        ("payment", 1, None, 2, 1, 20.0, 0.25),
        ("payment", None, None, 1, 1, 10.0, None),
        ("vehicle", None, 1, 3, 2, 30.0, 0.25),
    ]


def test_repriced_sums_are_exact_and_null_only_when_result_overflows(spark, feed):
    def make_priced_ride(ride_id, vehicle_type_id, miles, subtotal, booked=0):
        measures = {
            "distance_miles": miles,
            "duration_minutes": 1,
            "surge_multiplier": 1,
            "subtotal": subtotal,
        }
        return ride(ride_id, booked, vehicle_type_id=vehicle_type_id, **measures)

    feed.load(
        "map_vehicle_types",
        *((type_id, None, None, 2.5, 1.75, 0.35) for type_id in (1, 2, 3, 4)),
    )
    feed.send(
        make_priced_ride("a", 1, 169135800946915.8, 2.675),
        make_priced_ride("early", 1, 1, 1, booked=-1),
        make_priced_ride("b", 1, 1, None),
    )
    feed.send(
        make_priced_ride("c", 2, 1e300, 1e40), make_priced_ride("d", 2, -1e300, -1e40)
    )
    feed.send(make_priced_ride("e", 3, 0, 1e36), make_priced_ride("f", 4, 1e36, 1))
    assert collect_sorted_rows(revenue.rate_card_gap(spark, feed.dir)) == [
        (
            1,
            1,
            2,
            Decimal("2.68"),
            Decimal("295987651657105.50"),
            Decimal("295987651657102.82"),
        ),
        (2, 2, 0, 0, Decimal("5.70"), Decimal("5.70")),
        (3, 1, 0, None, Decimal("2.85"), Decimal(f"-{'9' * 35}7.15")),
        (4, 1, 0, 1, None, None),
    ]


def test_rolling_totals_include_days_without_rides(spark, feed):
    feed.send(
        ride("a", 0),
        ride("b", 6 * MINUTES_PER_DAY, total_fare=2),
        ride("c", 8 * MINUTES_PER_DAY - 1, total_fare=3),
    )
    rows = [
        row[2:]
        for row in collect_sorted_rows(revenue.rolling_city_revenue(spark, feed.dir))
    ]
    assert rows == [
        (10, 10, 10, None),
        *[(0, 10, 10, None)] * 5,
        (2, 12, 12, None),
        (3, 5, 15, 0.5),
    ]


def test_cancellation_is_determined_by_status_only(spark, feed):
    feed.load("map_cancellation_reasons", (1, "old"), (1, "new"))
    feed.send(
        ride("a", ride_status_id=2, cancellation_reason_id=1, subtotal=3),
        ride("b", ride_status_id=2),
    )
    feed.send(
        ride("c", cancellation_reason_id=1),
        ride("d", ride_status_id=None),
        ride("c", ride_status_id=2),
    )
    assert collect_sorted_rows(demand.cancellation_breakdown(spark, feed.dir)) == [
        (1, 1, "new", 1, 0.5, 0.25, 3.0),
        (1, None, None, 1, 0.5, 0.25, 0.0),
    ]


def test_demand_is_grouped_by_utc_weekday_and_hour(spark, feed):
    feed.send(
        ride("a", MINUTES_PER_DAY - 1, surge_multiplier=1),
        ride("b", MINUTES_PER_DAY - 60, surge_multiplier=9, ride_status_id=2),
    )
    feed.send(
        ride("c", MINUTES_PER_DAY),
        ride("d", 8 * MINUTES_PER_DAY + 59),
        ride("e", booking_timestamp="soon"),
    )
    assert collect_sorted_rows(demand.hourly_demand_and_surge(spark, feed.dir)) == [
        (1, 1, 0, 2, 0, 0, None, 0.5),
        (1, 7, 23, 2, 1, 1, 5.0, 0.5),
    ]


def test_net_flow_subtracts_rides_in_opposite_direction(spark, feed):
    feed.load(
        "map_cities",
        (1, "new", None, None, str(at(5))),
        (1, "old", None, None, str(at(0))),
        (2, "undated"),
    )
    routes = [(1, 2, 4), (1, 2, None), (2, 1, None), (1, 1, 1), (1, 3, 2), (1, None, 1)]
    for i, (origin, destination, miles) in enumerate(routes):
        feed.send(
            ride(
                str(i),
                pickup_city_id=origin,
                dropoff_city_id=destination,
                distance_miles=miles,
            )
        )
    assert collect_sorted_rows(demand.city_flow_matrix(spark, feed.dir)) == [
        (1, 1, "new", "new", 1, 1.0, 0.25, 0),
        (1, 2, "new", None, 2, 4.0, 0.5, 1),
        (1, 3, "new", None, 1, 2.0, 0.25, 1),
        (2, 1, None, "new", 1, None, 1.0, -1),
    ]


def test_wait_percentiles_use_nearest_rank(spark, feed):
    feed.send(
        *(
            make_completed_ride(str(i), wait, 99, booked=0)
            for i, wait in enumerate([-1, 0, 1, 1, 1, 1, 2, 3, 4, 5, 12])
        )
    )
    assert collect_sorted_rows(demand.pickup_wait_percentiles(spark, feed.dir)) == [
        (1, day(-6), 10, 60.0, 300.0, 720.0, 180.0)
    ]


def test_scorecard_rates_only_completed_rides_and_breaks_ties_by_lowest_city_id(
    spark, feed
):
    feed.send(
        ride("a", rating=5.9, pickup_city_id=3, tip_amount=2),
        ride("b", rating=0.9, pickup_city_id=2),
    )
    feed.send(
        ride("c", ride_status_id=2, rating=1, pickup_city_id=None, vehicle_id=None),
        ride("e", driver_id=None),
    )
    feed.send(ride("d", ride_status_id=None, pickup_city_id=None, vehicle_id="w"))
    assert collect_sorted_rows(fleet.driver_scorecard(spark, feed.dir)) == [
        ("d", 4, 2, 2, 0.25, 20.0, 2.0, 1, 5.0, 2)
    ]


def test_fares_are_rounded_before_summing_and_overflowed_total_ranks_first(spark, feed):
    fares = [
        ("a", 0.005),
        ("a", 0.005),
        ("B", 0.02),
        ("c", -2.675),
        ("d", 1e40),
        ("d", 1),
        ("e", None),
    ]
    for i, (person_id, fare) in enumerate(fares):
        feed.send(
            ride(
                str(i),
                i * 300,
                driver_id=person_id,
                passenger_id=person_id,
                total_fare=fare,
            )
        )
    two_cents = Decimal("0.02")
    negative_total = Decimal("-2.68")
    assert [
        row[1:]
        for row in collect_sorted_rows(
            fleet.top_drivers_per_city(spark, feed.dir, places=3)
        )
    ] == [
        (day(-6), 1, "d", None, 1),
        (day(-6), 2, "B", two_cents, 1),
        (day(-6), 3, "a", two_cents, 2),
        (day(1), 1, "d", 1, 1),
    ]
    assert [
        (*row[:2], *row[4:])
        for row in collect_sorted_rows(
            passengers.passenger_lifetime_value(spark, feed.dir)
        )
    ] == [
        ("B", 1, 1, two_cents, 2),
        ("a", 2, 1, two_cents, 2),
        ("c", 1, 1, negative_total, 5),
        ("d", 2, 0, None, 1),
        ("e", 1, 0, 0, 4),
    ]


def test_cohort_retention_uses_earliest_booking_and_omits_inactive_weeks(spark, feed):
    feed.send(
        ride("a", 8 * MINUTES_PER_DAY),
        ride("b", 9 * MINUTES_PER_DAY),
        ride("c", 0, passenger_id="q"),
        ride("d", MINUTES_PER_DAY, passenger_id="r"),
    )
    feed.send(ride("late", MINUTES_PER_DAY - 1), enqueued=20 * MINUTES_PER_DAY)
    assert collect_sorted_rows(
        passengers.passenger_cohort_retention(spark, feed.dir)
    ) == [
        (date(2025, 3, 3), 0, 2, 2, 1.0),
        (date(2025, 3, 3), 2, 1, 2, 0.5),
        (date(2025, 3, 10), 0, 1, 1, 1.0),
    ]


def test_shift_ends_when_gap_since_latest_dropoff_exceeds_two_hours(spark, feed):
    feed.send(
        make_completed_ride("a", 0, 200),
        make_completed_ride("inside", 10, 20),
        make_completed_ride("b", 320, 400),
        make_completed_ride("c", 521, 530),
        make_completed_ride("none", 5, 5),
    )
    assert collect_sorted_rows(fleet.driver_shifts(spark, feed.dir)) == [
        ("d", at(0), at(400), 3, 16_800.0, 0.7),
        ("d", at(521), at(530), 1, 540.0, 1.0),
    ]


def test_back_to_back_trips_do_not_overlap_or_increase_peak_concurrency(spark, feed):
    feed.send(
        make_completed_ride("z", 0, 2 * MINUTES_PER_DAY),
        make_completed_ride("a", 5, 10, vehicle_id=None),
        make_completed_ride("b", 10, MINUTES_PER_DAY + 1),
        make_completed_ride("b", 0, 9),
    )
    assert collect_sorted_rows(fleet.overlapping_driver_trips(spark, feed.dir)) == [
        ("d", "a", "z", 300.0, None),
        ("d", "b", "z", 60.0 * (MINUTES_PER_DAY - 9), True),
    ]
    assert collect_sorted_rows(fleet.peak_concurrent_trips(spark, feed.dir)) == [
        (1, day(0), 2, at(5)),
        (1, day(1), 2, at(MINUTES_PER_DAY)),
    ]


def test_reverting_vehicle_colour_creates_new_version(spark, feed):
    observations = [(0, "red"), (0, "ignored"), (1, "red"), (3, "red"), (2, None)]
    feed.send(
        *(ride(None, booked, vehicle_color=colour) for booked, colour in observations)
    )
    assert collect_sorted_rows(fleet.vehicle_change_history(spark, feed.dir)) == [
        ("v", 1, None, "red", 1, at(0), at(2), 2),
        ("v", 2, None, None, 1, at(2), at(3), 1),
        ("v", 3, None, "red", 1, at(3), None, 1),
    ]


def test_hotspots_floor_coordinates_to_grid_and_count_diagonal_neighbours(spark, feed):
    points = [
        (-0.001, -0.001),
        (0.001, 0.001),
        (0.002, 0.002),
        (0.025, 0.0),
        (0.0, 0.0),
        (90.1, 0.0),
    ]
    feed.send(
        *(
            ride(str(i), pickup_latitude=lat, pickup_longitude=lon)
            for i, (lat, lon) in enumerate(points)
        )
    )
    assert collect_sorted_rows(places.pickup_hotspots(spark, feed.dir)) == [
        (1, 1, 0, 0, 2, 3),
        (1, 2, -1, -1, 1, 3),
        (1, 3, 2, 0, 1, 1),
    ]


def test_detour_requires_ratio_above_two_and_direct_distance_of_at_least_one_mile(
    spark, feed
):
    def make_northbound_ride(ride_id, pickup_lat, dropoff_lat, miles):
        coords = {
            "pickup_latitude": pickup_lat,
            "pickup_longitude": 0,
            "dropoff_latitude": dropoff_lat,
            "dropoff_longitude": 0,
        }
        return ride(ride_id, distance_miles=miles, **coords)

    feed.send(
        make_northbound_ride("a", 1, 2, 139), make_northbound_ride("b", 1, 2, 138)
    )
    feed.send(
        make_northbound_ride("short", 1, 1.01, 50),
        make_northbound_ride("from nowhere", 0, 1, 500),
    )
    miles_per_degree = 3958.8 * math.pi / 180
    assert_same_rows(
        collect_sorted_rows(places.route_detours(spark, feed.dir)),
        [("a", "d", 139.0, miles_per_degree, 139 / miles_per_degree)],
    )

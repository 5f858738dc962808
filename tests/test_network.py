"""Tests that compare graph operators and jobs with brute-force results. The contact details are synthetic."""

import heapq
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from kerbside.network.accounts import linked_passenger_accounts
from kerbside.network.trips import (
    fastest_times_from_hub,
    location_importance,
    service_area_communities,
)
from kerbside.operators.graph import connected_components
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.samples import ride


def add_trips(feed, trips):
    feed.send(
        *(
            ride(
                f"r{i}",
                pickup_location_id=source,
                dropoff_location_id=target,
                duration_minutes=minutes,
            )
            for i, (source, target, minutes) in enumerate(trips)
        ),
        ride("r0", pickup_location_id="repeat", dropoff_location_id="repeat"),
        ride(
            "cancelled",
            pickup_location_id="p0",
            dropoff_location_id="unseen",
            ride_status_id=2,
            duration_minutes=5,
        ),
        ride(
            "endless",
            pickup_location_id="p0",
            dropoff_location_id=None,
            duration_minutes=5,
        ),
    )


def make_random_trips(count=70):
    rng = random.Random(3)
    durations = [4, 5, 10, 15, 121]
    return [
        (f"p{rng.randrange(18)}", f"p{rng.randrange(3, 24)}", rng.choice(durations))
        for _ in range(count)
    ]


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = [(node, node + 1) for node in range(600)]
    star = [(1000, node) for node in range(1001, 1300)]
    components = defaultdict(set)
    edges_df = spark.createDataFrame(
        [*chain, *star, (5000, 5000)], "source INT, target INT"
    )
    for node, label in connected_components(edges_df).collect():
        components[label].add(node)
    assert sorted(components.values(), key=min) == [
        set(range(601)),
        set(range(1000, 1300)),
        {5000},
    ]


def test_accounts_are_linked_by_email_and_phone(spark, feed):
    contacts = [
        ("d", " Ann@Mail.test", None),
        ("c", "ann@mail.test ", "555-01"),
        ("b", None, "(555) 01"),
        ("b", "second@mail.test", None),
        ("a", "second@mail.test", "n/a"),
        ("e", "55501", "n/a"),
        ("f", "  ", ""),
        ("F", "", None),
        (None, "ann@mail.test", "7"),
        ("g", "É@mail.test", "7"),
        ("h", "é@mail.test", None),
    ]
    columns = ("passenger_id", "passenger_email", "passenger_phone")
    feed.send(*(ride(None, **dict(zip(columns, contact))) for contact in contacts))
    expected = [
        *((passenger, "a", 4) for passenger in "abcd"),
        *((passenger, passenger, 1) for passenger in "efFgh"),
    ]
    assert_same_rows(
        collect_sorted_rows(linked_passenger_accounts(spark, feed.dir)), expected
    )


def test_location_importance_matches_power_iteration(spark, feed):
    trips = make_random_trips()
    add_trips(feed, trips)
    locations = sorted({location for trip in trips for location in trip[:2]})
    adjacency = np.zeros((len(locations), len(locations)))
    for source, target, _ in trips:
        adjacency[locations.index(source), locations.index(target)] += 1
    transitions = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    scores = np.full(len(locations), 1 / len(locations))
    for _ in range(20):
        scores = 0.15 / len(locations) + 0.85 * scores @ (
            transitions / transitions.sum(axis=1, keepdims=True)
        )
    expected = list(
        zip(locations, scores, adjacency.sum(axis=1), adjacency.sum(axis=0))
    )
    assert_same_rows(
        collect_sorted_rows(location_importance(spark, feed.dir)), expected
    )


def test_fastest_times_match_dijkstra(spark, feed):
    trips = make_random_trips()
    add_trips(feed, trips)
    edges = [trip for trip in trips if trip[0] != trip[1] and 5 <= trip[2] <= 120]
    out_degrees = Counter(source for source, _, _ in edges)
    heap = [
        (
            0,
            0,
            min(out_degrees, key=lambda location: (-out_degrees[location], location)),
        )
    ]
    visited = {}
    while heap:
        minutes, hops, location = heapq.heappop(heap)
        if location not in visited:
            visited[location] = location, minutes, hops
            for _, target, cost in (edge for edge in edges if edge[0] == location):
                heapq.heappush(heap, (minutes + cost, hops + 1, target))
    assert len(visited) > 10
    assert_same_rows(
        collect_sorted_rows(fastest_times_from_hub(spark, feed.dir)),
        list(visited.values()),
    )


def test_service_areas_match_ground_truth_communities(spark, feed):
    rng = random.Random(5)
    intra_area_trips = [
        (f"{area}{rng.randrange(10)}", f"{area}{rng.randrange(10)}", 5)
        for area in "abcd"
        for _ in range(90)
    ]
    add_trips(
        feed,
        [
            *intra_area_trips,
            ("a1", "b2", 5),
            ("b3", "c4", 5),
            ("d5", "a6", 5),
            ("x0", "x1", 5),
            ("y0", "y0", 5),
        ],
    )
    areas = service_area_communities(spark, feed.dir).toPandas()
    assert (areas.area_id == areas.location_id.str[0] + "0").all()
    assert (areas.area_size == areas.groupby("area_id").area_id.transform("size")).all()
    assert (areas.trip_count.sum(), areas.inside_count.sum()) == (2 * 365, 2 * 362)

"""Tests that evaluate ML models on held-out rides and compare sketches with exact counts."""

import math
import random
from datetime import date

import numpy as np
import pytest

from kerbside.functions.geo import Point
from kerbside.models.anomalies import score_ride_anomalies
from kerbside.models.clusters import cluster_pickup_zones, segment_passengers
from kerbside.models.destinations import recommend_destinations
from kerbside.models.forecast import forecast_city_demand
from kerbside.models.predictions import predict_cancellation, predict_trip_duration
from kerbside.operators.clustering import cluster_points
from kerbside.quality.profile import HOT_KEY_COLUMNS, approx_hot_keys
from kerbside.reports.demand import approx_fare_quantiles
from kerbside.reports.passengers import approx_active_passengers
from tests.comparison import run_sql, collect_sorted_rows
from tests.samples import MINUTES_PER_DAY, ride


@pytest.fixture(scope="module")
def rides(data_dir):
    return run_sql(
        data_dir,
        "-- uses: rides\nSELECT *, coalesce(ride_status_id = 1, false) AS completed FROM rides",
    )


def test_cancellation_scores_meet_auc_threshold_and_are_calibrated(spark, data_dir):
    result = predict_cancellation(spark, data_dir).toPandas()
    num_positives = result.cancelled.sum()
    num_negatives = (~result.cancelled).sum()
    rank_sum = result.cancel_probability.rank()[result.cancelled].sum()
    auc = (
        (rank_sum - num_positives * (num_positives + 1) / 2)
        / num_positives
        / num_negatives
    )
    assert auc >= 0.72
    assert result.cancel_probability.between(0, 1).all()
    assert result.cancel_probability.mean() == pytest.approx(
        result.cancelled.mean(), abs=0.05
    )


@pytest.mark.parametrize("training_rides", [0, 1, 2, 30])
def test_predictions_handle_edge_case_features_without_target_leakage(
    spark, feed, training_rides
):
    training_set = [
        ride(
            f"old{n}",
            distance_miles=1.0 + n,
            duration_minutes=5 + 3 * n,
            ride_status_id=1 + n % 2,
        )
        for n in range(training_rides)
    ]
    edge_case_features = {
        "pickup_city_id": 99,
        "vehicle_type_id": None,
        "distance_miles": -1e300,
        "surge_multiplier": 1e300,
    }
    holdout_set = [
        ride(
            f"new{n}",
            2 * MINUTES_PER_DAY,
            **edge_case_features,
            duration_minutes=minutes,
            total_fare=9.0 * n,
            ride_status_id=status,
        )
        for n, (minutes, status) in enumerate([(None, 1), (100, 1), (7, 2)])
    ]
    feed.send(*training_set, *holdout_set)
    durations = [
        row[2] for row in collect_sorted_rows(predict_trip_duration(spark, feed.dir))
    ]
    probabilities = [
        row[2] for row in collect_sorted_rows(predict_cancellation(spark, feed.dir))
    ]
    assert durations == [durations[0]] * 2 and 5 <= durations[0] <= 120
    assert probabilities == [probabilities[0]] * 3 and 0 <= probabilities[0] <= 1


def test_forecast_ignores_rides_after_training_cutoff(spark, feed):
    baseline_rides = [
        ride(f"{day}-{n}", day * MINUTES_PER_DAY)
        for day in range(-13, 15)
        for n in range(4)
    ]
    spike_rides = [ride(f"rush{n}", 15 * MINUTES_PER_DAY) for n in range(50)]
    feed.send(
        *baseline_rides,
        *spike_rides,
        ride("new city", 16 * MINUTES_PER_DAY, pickup_city_id=2),
    )
    result = collect_sorted_rows(forecast_city_demand(spark, feed.dir))
    assert [row[:2] for row in result[::13]] == [
        (1, date(2025, 3, 24)),
        (1, date(2025, 4, 6)),
    ]
    assert [row[2] for row in result] == pytest.approx([4] * 14, rel=0.01)
    assert [row[3:] for row in result] == [(50, 4), *[(0, 4)] * 13]


def test_forecast_treats_missing_days_as_zero_demand(spark, feed):
    gap_days_by_city = {1: 56, 2: 57, 3: 3000}
    for city, gap_days in gap_days_by_city.items():
        days = [*[14] * 16, 14 - gap_days]
        feed.send(
            *(
                ride(f"{city}-{n}", day * MINUTES_PER_DAY, pickup_city_id=city)
                for n, day in enumerate(days)
            )
        )
    means = (
        forecast_city_demand(spark, feed.dir)
        .toPandas()
        .groupby("pickup_city_id")
        .forecast_rides.mean()
    )
    for city, gap_days in gap_days_by_city.items():
        counts = [16, *[0] * (gap_days - 1), 1]
        assert means[city] == pytest.approx(
            np.average(counts, weights=0.5 ** (np.arange(gap_days + 1) / 14)), rel=0.15
        )
    assert means[1] == pytest.approx(means[2], rel=0.02)


def test_zone_clustering_handles_single_point_and_globally_scattered_points(
    spark, feed
):
    rng = random.Random(2)
    scattered_points = [
        (1, rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(6000)
    ]
    points = [
        *scattered_points,
        (2, 1.0, 2.0),
        (2, 1.0, 2.0),
        (2, 0.0, 0.0),
        (3, 91.0, 0.0),
        (None, 1.0, 1.0),
    ]
    columns = ("pickup_city_id", "pickup_latitude", "pickup_longitude")
    feed.send(
        *(ride(str(n), **dict(zip(columns, point))) for n, point in enumerate(points))
    )
    *scattered_zones, single_point_zone = collect_sorted_rows(
        cluster_pickup_zones(spark, feed.dir)
    )
    assert (
        len(scattered_zones),
        sum(zone[4] for zone in scattered_zones),
        single_point_zone,
    ) == (5, 6000, (2, 1, 1.0, 2.0, 2))


def test_centroids_converge_to_cluster_means_from_coarse_seed_grid(spark, monkeypatch):
    monkeypatch.setattr("kerbside.operators.clustering.SEED_CELLS", 3)
    points_df = spark.range(600).selectExpr("1 AS city", "id / 1000 AS y", "0.1D AS x")
    zones = collect_sorted_rows(cluster_points(points_df, "city", Point("y", "x"), 2))
    assert [zone[2] for zone in zones] == pytest.approx([0.15, 0.45], abs=0.002)


@pytest.mark.parametrize(
    ("fares", "segments"), [([0.1, 0.1, 0.1], [1, 1, 1]), ([5.0, 5.0, 90.0], [2, 2, 1])]
)
def test_passengers_with_identical_features_share_a_segment(
    spark, feed, fares, segments
):
    feed.send(
        *(
            ride(str(n), passenger_id=str(n), total_fare=fare)
            for n, fare in enumerate([*fares, -1.0, None])
        )
    )
    assert [
        row[-1] for row in collect_sorted_rows(segment_passengers(spark, feed.dir))
    ] == segments


def test_recommendations_fall_back_to_destinations_seen_in_training(spark, feed):
    feed.send(
        ride("1", passenger_id="p", dropoff_location_id="y"),
        ride("2", passenger_id="q", dropoff_location_id="x", pickup_city_id=None),
        ride("3", 2 * MINUTES_PER_DAY, passenger_id="later", dropoff_location_id="z"),
    )
    recommendations = collect_sorted_rows(recommend_destinations(spark, feed.dir))
    assert recommendations == [
        ("p", 1, "y"),
        ("p", 2, "x"),
        ("q", 1, "x"),
        ("q", 2, "y"),
    ]


def test_multivariate_outliers_get_highest_anomaly_scores(spark, feed):
    rng = random.Random(4)

    def make_trip(ride_id, miles, **overrides):
        minutes = round(miles * rng.uniform(2.5, 3.5))
        surge = rng.uniform(1, 2)
        latitudes = {
            "pickup_latitude": 10.0,
            "dropoff_latitude": 10 + miles / rng.uniform(80, 95),
        }
        fare = (2.5 + 1.75 * miles + 0.35 * minutes) * surge + rng.random()
        measures = {
            "distance_miles": miles,
            "duration_minutes": minutes,
            "surge_multiplier": surge,
            "total_fare": fare,
        }
        return ride(
            ride_id,
            pickup_longitude=5.0,
            dropoff_longitude=5.0,
            **{**latitudes, **measures, **overrides},
        )

    normal_rides = [
        make_trip(f"ordinary{n}", math.exp(rng.uniform(1, 3))) for n in range(400)
    ]
    # Each overridden value is common among the normal rides, but anomalous for such a short trip.
    outliers = [
        make_trip("total_fare", 3.0, total_fare=60.0),
        make_trip("direct_miles", 3.0, dropoff_latitude=10.2),
        make_trip("distance_miles", 3.0, distance_miles=18.0, duration_minutes=None),
    ]
    outliers.append(make_trip("surge_multiplier", 3.0, surge_multiplier=-1e300))
    feed.send(
        *normal_rides,
        *outliers,
        make_trip("partial", 5.0, total_fare=None),
        {"ride_id": "blank"},
    )
    result = score_ride_anomalies(spark, feed.dir).toPandas()
    flagged = result[result.is_anomaly]
    assert len(result) == 406 and np.isfinite(result.anomaly_score).all()
    assert sorted(flagged.ride_id) == sorted(row["ride_id"] for row in outliers)
    assert list(flagged.least_fitting) == list(flagged.ride_id)


def test_approx_passenger_counts_are_accurate_and_merge_across_runs(spark, feed, store):
    for day in range(3):
        passenger_ids = [*map(str, range(day * 2000, day * 2000 + 4000)), None]
        feed.send(
            *(
                ride(None, day * MINUTES_PER_DAY, passenger_id=passenger_id)
                for passenger_id in passenger_ids
            )
        )
        feed.send(ride("blank id", passenger_id="", pickup_city_id=2))
        result_df = approx_active_passengers(spark, feed.dir, store.root)
    rows = collect_sorted_rows(result_df)
    assert [row[3] for row in rows] == [12_000, 4000, 4000, 4000, 4000, 8000, 3, 3, 3]
    assert [row[4] for row in rows] == pytest.approx(
        [8000, 4000, 4000, 4000, 4000, 6000, 1, 1, 1], rel=0.03
    )


def test_approx_fare_quantiles_are_within_rank_error(spark, feed):
    fares = random.Random(6).sample(range(-100, 4900), 5000)
    feed.send(
        *(
            ride(str(fare), total_fare=fare, pickup_city_id=None)
            for fare in [*fares, None]
        )
    )
    [(*exact_values, p50, p90, p99)] = collect_sorted_rows(
        approx_fare_quantiles(spark, feed.dir)
    )
    assert exact_values == [None, 1, 5000, -100, 4899]
    assert (p50, p90, p99) == pytest.approx((2399, 4399, 4849), abs=10)


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark, feed):
    keys = [
        *["hot"] * 10_000,
        *["warm"] * 200,
        *["tepid"] * 150,
        *map(str, range(29_650)),
        *[None] * 5000,
    ]
    random.Random(7).shuffle(keys)
    feed.load("bulk_rides", *({HOT_KEY_COLUMNS[0]: key} for key in keys))
    hot_keys = collect_sorted_rows(approx_hot_keys(spark, feed.dir))
    assert [(row[1], row[3]) for row in hot_keys] == [("hot", 40_000), ("warm", 40_000)]
    assert [row[2] for row in hot_keys] == pytest.approx([10_000, 200], abs=40)

"""K-means clustering of geographic points, run for all groups in parallel."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lit,
    row_number,
)

from kerbside.functions.geo import Point
from kerbside.operators.joins import broadcast_if_small
from kerbside.storage.scratch import materialize, materialize_with_metrics, release

SEED_CELLS = 4096

# The finest grid has cells of about 100 metres. Cells are four times as wide at each coarser level,
# and the coarsest grid keeps any group within `SEED_CELLS`.
_CELLS_PER_DEGREE = 1024
_GRID_SHIFTS = range(0, 15, 2)

_RESTARTS = 8
_MAX_STEPS = 50


def cluster_points(
    points: DataFrame,
    key: str,
    point: Point,
    num_clusters: int,
    tolerance: float = 1e-5,
    max_iterations: int = 20,
) -> DataFrame:
    """Return up to `num_clusters` centroids per key, each with its cluster `number` and `size` in points.

    Runs Lloyd's algorithm on all points, with one join and one aggregation per iteration, until no centroid
    moves more than `tolerance` degrees or `max_iterations` is reached. Only initialisation uses a grid,
    capped at `SEED_CELLS` cells per key so that a single task can run k-means on it with several restarts.
    Centroids are numbered in latitude and longitude order. Equidistant points go to the lower number.
    """
    points = materialize(
        points.selectExpr(
            key, f"{point.latitude} AS latitude", f"{point.longitude} AS longitude"
        )
    )
    centroids = materialize(
        _seed_centres(_aggregate_grid_cells(points, key), key, num_clusters)
    )
    squared_distance = "pow(centre[0] - latitude, 2) + pow(centre[1] - longitude, 2)"
    nearest_centroid = expr(
        f"array_min(transform(centres, centre -> struct({squared_distance} AS distance, centre))).centre AS centre"
    )
    clusters = centroids
    for _ in range(max_iterations):
        grouped = points.join(broadcast_if_small(centroids), key).groupBy(
            key, nearest_centroid
        )
        means = grouped.agg(count("*"), avg("latitude"), avg("longitude"))
        means = means.toDF(key, "centre", "size", "latitude", "longitude")
        previous, (clusters, metrics) = clusters, materialize_with_metrics(
            means, farthest=expr(f"sqrt(max({squared_distance}))")
        )
        release(previous)
        if (metrics["farthest"] or 0) <= tolerance:
            break
        centroids = clusters.groupBy(key).agg(
            collect_list(array("latitude", "longitude")).alias("centres")
        )
    release(points)
    numbered = clusters.withColumn(
        "number", row_number().over(Window.partitionBy(key).orderBy("centre"))
    )
    return numbered.selectExpr(
        key, "number", "centre[0] AS latitude", "centre[1] AS longitude", "size"
    )


def _aggregate_grid_cells(points: DataFrame, key: str) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("latitude", "longitude", "weight")]
    y, x = (floor(col(name) * _CELLS_PER_DEGREE) for name in ("latitude", "longitude"))
    fine_cells = materialize(
        points.withColumn("weight", lit(1))
        .groupBy(key, y.alias("y"), x.alias("x"))
        .agg(*sums)
    )
    cell_coords = [expr(f"shiftright({axis}, shift)").alias(axis) for axis in "yx"]
    occupied_cells = (
        fine_cells.withColumn("shift", explode(lit(list(_GRID_SHIFTS))))
        .select(key, "shift", *cell_coords)
        .distinct()
    )
    eligible_grids = (
        occupied_cells.groupBy(key, "shift").count().where(col("count") <= SEED_CELLS)
    )
    selected_grids = materialize(
        eligible_grids.groupBy(key).agg(F.min("shift").alias("shift"))
    )
    return (
        fine_cells.join(broadcast_if_small(selected_grids), key)
        .groupBy(key, *cell_coords)
        .agg(*sums)
    )


def _seed_centres(cells: DataFrame, key: str, num_clusters: int) -> DataFrame:
    def squared_distances(coords, centroids):
        return ((coords[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    def run_kmeans(coords, weights, rng):
        centroids, sampling_weights = coords[:0], weights
        while len(centroids) < num_clusters and sampling_weights.sum() > 0:
            centroids = np.vstack(
                [
                    centroids,
                    coords[
                        rng.choice(
                            len(coords), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = weights * squared_distances(coords, centroids).min(
                axis=1
            )
        for _ in range(_MAX_STEPS):
            assignments = squared_distances(coords, centroids).argmin(axis=1)
            member_weights = (assignments == np.unique(assignments)[:, None]) * weights
            centroids, previous = (
                member_weights @ coords / member_weights.sum(axis=1, keepdims=True),
                centroids,
            )
            if np.array_equal(centroids, previous):
                break
        return (
            weights @ squared_distances(coords, centroids).min(axis=1),
            centroids.tolist(),
        )

    def fit_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["y", "x"])
        weights = group["weight"].to_numpy(float)
        coords = group[["latitude", "longitude"]].to_numpy() / weights[:, None]
        _, centroids = min(
            run_kmeans(coords, weights, np.random.default_rng(seed))
            for seed in range(_RESTARTS)
        )
        return pd.DataFrame({key: [group[key].iloc[0]], "centres": [centroids]})

    key_type = cells.schema[key].dataType.simpleString()
    return cells.groupBy(key).applyInPandas(
        fit_group, f"{key} {key_type}, centres ARRAY<ARRAY<DOUBLE>>"
    )

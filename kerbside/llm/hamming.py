"""Link 64-bit fingerprints within a Hamming radius using exact, tiled comparison.

Comparing all pairs of tiles would be quadratic in the corpus size, so the bits are split into fields.
Two fingerprints within the radius differ in at most that many fields, and therefore share a bucket for
some combination of the other fields (Manku, Jain and Das Sarma, 2007). There are no false negatives.

Each bucket is ordered by popcount and split into slabs, one per table row, which tasks then split
into tiles. At both levels, pairs whose popcounts differ by more than the radius are pruned.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    count,
    expr,
    lit,
    posexplode,
)

from kerbside.llm.components import find_local_components
from kerbside.llm.frames import stage, stage_with_metrics
from kerbside.llm.texts import Batches
from kerbside.operators.joins import broadcast_if_small
from kerbside.storage.scratch import release

TILE_SIZE = 256
SLAB_SIZE = 4096

_BUCKET_KEY = ["choice", "bits"]


def link_fingerprints(
    fingerprints: DataFrame, radius: int, slab_size: int = SLAB_SIZE
) -> DataFrame:
    """Return (`source`, `target`) edges with the same connected components as the graph of all pairs within `radius`.

    Fingerprints are deduplicated before comparison. The matches in each pair of slabs are reduced to one
    edge per fingerprint, so a large cluster of near-duplicates never emits all of its pairs.
    """
    distinct, metrics = stage_with_metrics(
        fingerprints.select("fingerprint").distinct(), count=count("*")
    )
    masks = bucket_masks(radius, buckets=2 * metrics["count"] // slab_size)
    masked = array(
        *(col("fingerprint").bitwiseAND(lit(mask).cast("long")) for mask in masks)
    )
    bucketed = distinct.select(
        "*",
        bit_count("fingerprint").alias("ones"),
        posexplode(masked).alias(*_BUCKET_KEY),
    )

    oversized_buckets, metrics = stage_with_metrics(
        _count_oversized_buckets(bucketed, slab_size), count=count("*")
    )
    slabs = stage(_build_slabs(bucketed, oversized_buckets, slab_size))
    pairs = slabs.selectExpr("fingerprints", "CAST(NULL AS array<long>) AS others")
    if metrics["count"]:
        pairs = pairs.unionByName(_pair_slabs(slabs.filter("crowded"), radius))
    edges = stage(
        pairs.mapInArrow(partial(_link_slabs, radius), "source long, target long")
    )
    release(distinct, oversized_buckets, slabs)
    return edges


def bucket_masks(radius: int, buckets: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` are equal under at least one mask.

    More fields produce more masks, each with more bits. Uses the fewest fields that yield at least `buckets` buckets.
    """
    num_fields = radius + 1
    while num_fields < 64 and 2 ** (64 * (num_fields - radius) // num_fields) < buckets:
        num_fields += 1
    field_masks = [
        sum(1 << bit for bit in range(field, 64, num_fields))
        for field in range(num_fields)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(field_masks, num_fields - radius)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def find_near_pairs(
    left: np.ndarray, right: np.ndarray | None, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the unequal pairs within `radius` for each compared pair of tiles. If `right` is None, self-join `left`."""
    left_tiles = _split_into_tiles(left)
    right_tiles = None if right is None else _split_into_tiles(right)
    for i, (left_tile, left_min, left_max) in enumerate(left_tiles):
        for right_tile, right_min, right_max in (
            left_tiles[i:] if right_tiles is None else right_tiles
        ):
            if max(right_min - left_max, left_min - right_max) <= radius:
                distances = np.bitwise_count(left_tile[:, None] ^ right_tile)
                rows, columns = np.nonzero((distances <= radius) & (distances > 0))
                yield left_tile[rows].view(np.int64), right_tile[columns].view(np.int64)


def _split_into_tiles(fingerprints: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Sort fingerprints by popcount and return each tile with its minimum and maximum popcount."""
    unsigned = fingerprints.view(np.uint64)
    ordered = unsigned[np.argsort(np.bitwise_count(unsigned), kind="stable")]
    tiles = (
        ordered[start : start + TILE_SIZE]
        for start in range(0, len(ordered), TILE_SIZE)
    )
    return [
        (tile, int(tile[0]).bit_count(), int(tile[-1]).bit_count()) for tile in tiles
    ]


def _count_oversized_buckets(bucketed: DataFrame, slab_size: int) -> DataFrame:
    """For buckets larger than `slab_size`, count the fingerprints at each popcount and those below it."""
    bucket_window = Window.partitionBy(*_BUCKET_KEY)
    counts = bucketed.groupBy(*_BUCKET_KEY, "ones").count()
    count_below = F.sum("count").over(bucket_window.orderBy("ones")) - col("count")
    return counts.withColumns(
        {"below": count_below, "size": F.sum("count").over(bucket_window)}
    ).filter(col("size") > slab_size)


def _build_slabs(
    bucketed: DataFrame, oversized_buckets: DataFrame, slab_size: int
) -> DataFrame:
    joined = bucketed.join(
        broadcast_if_small(oversized_buckets), [*_BUCKET_KEY, "ones"], "left"
    )
    slab_id = expr(
        f"(below + pmod(xxhash64(fingerprint), count)) DIV {slab_size}"
    ).alias("slab")
    slabs = joined.groupBy(*_BUCKET_KEY, slab_id).agg(
        collect_list("fingerprint").alias("fingerprints"),
        F.min("ones").alias("fewest"),
        F.max("ones").alias("most"),
    )
    return slabs.withColumn("crowded", col("slab").isNotNull()).filter(
        "crowded OR size(fingerprints) > 1"
    )


def _pair_slabs(slabs: DataFrame, radius: int) -> DataFrame:
    """Pair each bucket's slabs by id before joining their fingerprints, to spread comparisons across many tasks."""
    right_slabs = slabs.selectExpr(
        *_BUCKET_KEY, "slab AS other", "fewest", "fingerprints AS others"
    )
    pairs = slabs.select(*_BUCKET_KEY, "slab", "most").join(
        right_slabs.drop("others"), _BUCKET_KEY
    )
    pairs = pairs.filter(f"slab < other AND fewest - most <= {radius}")
    pairs = pairs.repartition(*_BUCKET_KEY, "slab").join(
        slabs.select(*_BUCKET_KEY, "slab", "fingerprints"), [*_BUCKET_KEY, "slab"]
    )
    pairs = pairs.repartition(*_BUCKET_KEY, "other").join(
        right_slabs.drop("fewest"), [*_BUCKET_KEY, "other"]
    )
    return pairs.select("fingerprints", "others")


def _link_slabs(radius: int, batches: Batches) -> Batches:
    for batch in batches:
        edges = []
        for left, right in zip(batch["fingerprints"], batch["others"]):
            right = right.values.to_numpy() if right.is_valid else None
            if matches := [
                pairs
                for pairs in find_near_pairs(left.values.to_numpy(), right, radius)
                if len(pairs[0])
            ]:
                star_edges = np.stack(
                    find_local_components(*np.concatenate(matches, axis=1))
                )
                edges.append(star_edges[:, star_edges[0] != star_edges[1]])
        if edges:
            yield pa.record_batch(
                list(np.concatenate(edges, axis=1)), ["source", "target"]
            )

"""Graph algorithms on edge lists with `source` and `target` columns.

Each iteration joins and aggregates scratch tables. This keeps query plans short and limits recomputation
after executor loss to one iteration. Each iteration's table is released as soon as the next is materialized.

Static edges are shuffled once, with high-degree nodes salted across buckets, so later iterations shuffle
only node values. When edges change on every iteration, adaptive query execution (AQE) handles the skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from kerbside.operators.hot_keys import RepeatedJoin, join_lookup
from kerbside.storage.scratch import materialize, materialize_with_metrics, release


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    attribute_columns = [
        name for name in edges.columns if name not in ("source", "target")
    ]
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)",
        *attribute_columns,
    )


def index_nodes(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign numeric node IDs, which are much cheaper than names to join and shuffle on every iteration.

    Returns each `node` with its ID (`number`) and its `outgoing` and `incoming` edge `weight` totals,
    and the edges expressed as IDs, each with its source's `outgoing` total.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, outgoing, incoming)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("outgoing").alias("outgoing"), F.sum("incoming").alias("incoming")
    )
    nodes = materialize(
        degrees.sortWithinPartitions("node").withColumn(
            "number", monotonically_increasing_id()
        )
    )
    indexed_edges = join_lookup(
        edges, nodes.selectExpr("node AS target", "number AS target_number"), ["target"]
    )
    indexed_edges = join_lookup(
        indexed_edges,
        nodes.selectExpr("node AS source", "number", "outgoing"),
        ["source"],
        counted_in=edges,
    )
    return nodes, indexed_edges.selectExpr(
        "number AS source", "target_number AS target", "weight", "outgoing"
    )


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its `label`. Unlabelled nodes are left unchanged."""
    mapping = labels.selectExpr(f"node AS {column}", "label AS _label")
    return (
        df.join(mapping, column, "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def compose_labels(levels: list[DataFrame]) -> DataFrame:
    """Map each first-level node through all levels to its final label, joining the smallest tables first."""
    *lower_levels, labels = levels
    for level in reversed(lower_levels):
        labels = relabel(level.select("node", "label"), "label", labels)
    return labels.select("node", "label")


def contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame, int]:
    """Merge each node into the node with the lowest hash among itself and its neighbours.

    Returns each `node` with its new `label`, the remaining edges between labels, and the remaining edge
    count. With a new seed per round, the graph shrinks by a constant factor, even along long chains
    (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    hashed_endpoints = [
        struct(xxhash64(endpoint, lit(seed)), col(endpoint).alias("node"))
        for endpoint in ("source", "target")
    ]
    representative = F.min(least(*hashed_endpoints))["node"].alias("label")
    labels = materialize(
        symmetrize_edges(edges).groupBy(col("source").alias("node")).agg(representative)
    )
    contracted = relabel(relabel(edges, "source", labels), "target", labels).filter(
        "source != target"
    )
    contracted = contracted.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    contracted, metrics = materialize_with_metrics(
        contracted.distinct(), edges=count("*")
    )
    return labels, contracted, metrics["edges"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of an undirected graph with a `label` that identifies its connected component."""
    levels = []
    edges = edges.select("source", "target")
    while True:
        labels, contracted, edge_count = contract_graph(edges, seed=len(levels))
        levels.append(labels)
        release(edges)
        edges = contracted
        if not edge_count:
            components = materialize(compose_labels(levels))
            release(edges, *levels)
            return components


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return each `node` with its PageRank `score` and its `outgoing` and `incoming` edge `weight` totals.

    Scores start uniform and sum to 1. A dangling node's score is redistributed evenly across all nodes.
    """
    nodes, edges = index_nodes(edges)
    node_count = max(nodes.count(), 1)
    transition_weight = (damping * col("weight") / col("outgoing")).alias("share")
    edges_by_source = RepeatedJoin(
        edges.select(col("source").alias("number"), "target", transition_weight),
        ["number"],
    )

    received = nodes.selectExpr("number", "0D AS received")
    base_score = 1 / node_count
    for _ in range(iterations):
        contributions = edges_by_source.join(received, "left").groupBy(
            col("target").alias("number")
        )
        contributions = contributions.agg(
            F.sum(_score(base_score) * col("share")).alias("received")
        )
        previous, (received, metrics) = received, materialize_with_metrics(
            contributions, total=F.sum("received")
        )
        release(previous)
        base_score = (1 - (metrics["total"] or 0)) / node_count
    edges_by_source.release()
    scored = nodes.join(received, "number", "left")
    return scored.select(
        "node", _score(base_score).alias("score"), "outgoing", "incoming"
    )


def _score(base_score: float) -> Column:
    """Return a node's incoming contributions plus its uniform share of the teleport and dangling-node mass."""
    return coalesce("received", lit(0)) + base_score


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each `node` reachable from the origins with its minimum `cost` and fewest hops (`legs`) at that cost.

    Edge costs must be positive. Each iteration expands only the nodes whose path improved in the
    previous one, and the search stops when no path improves.
    """
    edges_by_source = RepeatedJoin(
        edges.selectExpr("source AS node", "target", "cost"), ["node"]
    )
    best_paths = materialize(
        origins.selectExpr(
            "node", "struct(0L AS cost, 0 AS legs) AS way", "true AS improved"
        )
    )
    while True:
        frontier = edges_by_source.join(best_paths.filter("improved"))
        candidates = frontier.selectExpr(
            "target", "struct(way.cost + cost AS cost, way.legs + 1 AS legs)", "true"
        )
        # On a tie the existing path sorts first, so only a strictly better path counts as an improvement.
        updated_paths = (
            best_paths.withColumn("improved", lit(False))
            .union(candidates)
            .groupBy("node")
        )
        updated_paths = updated_paths.agg(
            F.min(struct("way", "improved")).alias("choice")
        ).select("node", "choice.*")
        previous, (best_paths, metrics) = best_paths, materialize_with_metrics(
            updated_paths, improved=count_if("improved")
        )
        release(previous)
        if not metrics["improved"]:
            edges_by_source.release()
            return best_paths.select("node", "way.*")

"""Modularity-based community detection.

Implements the parallel Louvain method (Lu, Halappanavar and Kalyanaraman, 2015): all nodes move
simultaneously to the neighbouring community with the highest modularity gain, the communities become
the nodes of a coarser graph, and both phases repeat until modularity stops improving.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, struct, when

from kerbside.operators.graph import (
    symmetrize_edges,
    compose_labels,
    index_nodes,
    relabel,
)
from kerbside.operators.hot_keys import RepeatedJoin
from kerbside.operators.windows import with_key_totals
from kerbside.storage.scratch import materialize, materialize_with_metrics, release


def find_communities(edges: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return each `node` with its community `label`. Edges must have a `weight` and are treated as undirected.

    Iteration stops when the modularity gain falls below `tolerance`. Modularity cannot exceed 1,
    which guarantees termination.
    """
    nodes, edges = index_nodes(edges)
    level_edges, metrics = materialize_with_metrics(
        _merge_parallel_edges(symmetrize_edges(edges)), weight=F.sum("weight")
    )
    levels = []
    while True:
        labels, gain = _move_nodes(
            level_edges, float(metrics["weight"] or 1), tolerance
        )
        levels.append(labels)
        if gain < tolerance:
            release(level_edges)
            return nodes.join(
                compose_labels(levels).toDF("number", "label"), "number"
            ).select("node", "label")
        previous_edges = level_edges
        level_edges = materialize(
            _merge_parallel_edges(
                relabel(relabel(level_edges, "source", labels), "target", labels)
            )
        )
        release(previous_edges)


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _move_nodes(
    edges: DataFrame, total_weight: float, tolerance: float
) -> tuple[DataFrame, float]:
    """Run the local moving phase from singleton communities. Return the best labels and their modularity gain."""
    degrees = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    labels = materialize(degrees.withColumn("label", col("node")))
    edges_by_target = RepeatedJoin(edges, ["target"])
    proposal, modularity = _propose_moves(edges_by_target, labels, total_weight)
    initial_modularity = modularity
    while proposal is not None:
        next_proposal, proposal_modularity = _propose_moves(
            edges_by_target, proposal, total_weight
        )
        gain = proposal_modularity - modularity
        if gain > 0:
            labels, proposal, modularity = proposal, labels, proposal_modularity
        release(proposal)
        proposal = next_proposal
        if gain < tolerance:
            break
    if proposal is not None:
        release(proposal)
    edges_by_target.release()
    return labels, modularity - initial_modularity


def _propose_moves(
    edges_by_target: RepeatedJoin, labels: DataFrame, total_weight: float
) -> tuple[DataFrame | None, float]:
    """Return the labels after each node's best move (None if no node moves) and the input labels' modularity.

    A community's volume is the sum of its nodes' degrees. A node's gain from joining a community is
    the weight of its edges into it, minus the expected weight for a node of that degree in a random graph.
    """
    labels = labels.select("node", "degree", "label")
    with_volume = with_key_totals(
        labels, ["label"], "node", volume=(F.sum, col("degree"))
    )
    neighbours = with_volume.selectExpr(
        "node AS target", "label AS option", "volume AS option_volume"
    )
    candidates = (
        edges_by_target.join(neighbours)
        .groupBy(col("source").alias("node"), "option", "option_volume")
        .agg(
            F.sum("weight").alias("weight"),
            expr("sum(if(source = target, 0, weight)) AS to_others"),
        )
    )
    degree_fraction = col("degree") / total_weight
    gain = (col("to_others") - degree_fraction * col("option_volume")).alias("gain")
    # Two singletons could swap communities indefinitely, so a singleton may only move to a higher (volume, label).
    is_allowed = expr(
        "option != label AND (volume > degree OR (option_volume, option) > (volume, label))"
    )
    best_moves = (
        candidates.join(with_volume, "node")
        .groupBy("node", "degree", "label", "volume")
        .agg(
            F.max(when(is_allowed, struct(gain, "option"))).alias("best"),
            (
                expr("sum(if(option = label, to_others, 0))")
                - degree_fraction * expr("volume - degree")
            ).alias("staying"),
            (
                (
                    expr("sum(if(option = label, weight, 0))")
                    - degree_fraction * col("volume")
                )
                / total_weight
            ).alias("modularity"),
        )
    )
    should_move = col("best.gain") > col("staying")
    new_label = coalesce(when(should_move, col("best.option")), "label").alias("label")
    proposal = best_moves.select(
        "node", "degree", new_label, should_move.alias("moved"), "modularity"
    )
    proposal, metrics = materialize_with_metrics(
        proposal, moves=count_if("moved"), modularity=F.sum("modularity")
    )
    if not metrics["moves"]:
        release(proposal)
    return proposal if metrics["moves"] else None, metrics["modularity"] or 0.0

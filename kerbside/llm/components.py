"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from kerbside.llm.arrays import dense_ranks
from kerbside.llm.frames import stage
from kerbside.operators.graph import compose_labels, contract_graph
from kerbside.storage.scratch import release

EDGES_PER_TASK = 500_000


def label_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign each `node` in a `source`/`target` edge list a `label`: its component's representative node.

    Distributed graph contraction runs until at most `edges_per_task` edges remain. A single task
    processes the rest, which avoids a long tail of iterations over very little data.
    """
    levels = []
    edges = edges.select("source", "target")
    edge_count = None
    while edge_count is None or edge_count > edges_per_task:
        labels, contracted_edges, edge_count = contract_graph(edges, seed=len(levels))
        release(edges)
        levels.append(labels)
        edges = contracted_edges
    remaining_labels = edges.groupBy(lit(True)).applyInArrow(
        _label_remaining_edges, "node long, label long"
    )
    labels = stage(
        compose_labels([*levels, remaining_labels] if edge_count else levels)
    )
    release(edges, *levels)
    return labels


def find_local_components(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node id in each node's component."""
    nodes, endpoints = dense_ranks(np.concatenate([sources, targets]))
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((ancestors := roots[roots]) != roots).any():
            roots = ancestors
        endpoints = roots[endpoints]
    return nodes, nodes[roots]


def _label_remaining_edges(edges: pa.Table) -> pa.Table:
    return pa.table(
        list(
            find_local_components(
                edges["source"].to_numpy(), edges["target"].to_numpy()
            )
        ),
        ["node", "label"],
    )

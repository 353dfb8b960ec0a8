"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, min_by

from aislewise.llm.arrays import scatter
from aislewise.llm.tasks import Batches
from aislewise.operators.skew import LookupTable
from aislewise.workspace import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of an edge list (`left`, `right`: bigint) with a representative node as its `component`.

    Each iteration repartitions the edges evenly, so high-degree nodes do not cause skew. Each task computes its local
    components, and each node is merged into the lowest-ranked node that any task found connected to it.
    Ranks are reseeded every iteration, so the graph shrinks by a constant factor each time regardless of topology.
    """
    edges = materialize(edges.select("left", "right"))
    nodes = edges.select(explode(array("left", "right")).alias("node")).distinct()
    labels = nodes.withColumn("component", col("node"))
    for iteration in count():
        n_edges = edges.count()
        if not n_edges:
            return labels
        partitioned = edges.repartition(-(-n_edges // edges_per_task), "left", "right")
        star_edges = materialize(
            partitioned.mapInArrow(
                partial(_contract_to_stars, draw=iteration),
                "left bigint, right bigint, rank bigint",
            )
        )
        leaders = star_edges.groupBy(col("left").alias("member")).agg(
            min_by("right", "rank").alias("leader")
        )
        leader_lookup = LookupTable(leaders, ["member"])
        labels = materialize(_relabel_nodes(labels, "component", leader_lookup))
        contracted = _relabel_nodes(
            _relabel_nodes(star_edges, "left", leader_lookup), "right", leader_lookup
        ).filter("left != right")
        edges = materialize(
            contracted.selectExpr(
                "least(left, right) AS left", "greatest(left, right) AS right"
            ).distinct()
        )


def _relabel_nodes(df: DataFrame, column: str, leader_lookup: LookupTable) -> DataFrame:
    joined = leader_lookup.attach_to(df.withColumn("member", col(column)))
    return joined.withColumn(column, coalesce("leader", "member")).drop(
        "member", "leader"
    )


def _contract_to_stars(batches: Batches, draw: int) -> Batches:
    """Replace a partition's edges with one edge from each node to the lowest-ranked node in its local component."""
    endpoints = [
        np.stack([batch["left"].to_numpy(), batch["right"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes = np.hstack(endpoints).ravel()
    ranks = scatter(scatter(nodes.view(np.uint64)) + np.uint64(draw)).view(np.int64)
    ranks, first_indices, inverse_indices = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    members, roots = compute_spanning_edges(len(ranks), *inverse_indices.reshape(2, -1))
    nodes_by_rank = nodes[first_indices]
    yield pa.record_batch(
        {
            "left": nodes_by_rank[members],
            "right": nodes_by_rank[roots],
            "rank": ranks[roots],
        }
    )


def compute_spanning_edges(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node in `range(n_nodes)` to its root, the smallest node in its component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    members = np.flatnonzero(roots != np.arange(n_nodes))
    return members, roots[members]

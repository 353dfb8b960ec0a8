"""Exact Hamming-distance self-join of 64-bit fingerprints using a binary trie.

A trie node is the set of fingerprints that share a prefix. The join starts with the root paired with itself and
descends both sides together. Each step adds the number of differing prefix bits to the pair's distance (`errors`),
and pairs that exceed the maximum distance are pruned along with their subtrees.

Spark traverses the top of the trie as a DataFrame of node pairs. Once both nodes of a pair are small, a single task
traverses the rest. Large nodes are split further, so no task holds more than two small nodes regardless of skew.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, collect_list, explode, lit

from aislewise.llm.components import compute_spanning_edges
from aislewise.llm.tasks import Batches
from aislewise.operators.skew import LookupTable
from aislewise.operators.small_tables import create_small_table
from aislewise.workspace import materialize

BITS = 64
MAX_NODE_SIZE = 100_000

_LEVELS_PER_STEP = 4
_PAIRS_PER_CHUNK = 50_000
_EDGE_SCHEMA = "left bigint, right bigint"


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_node_size: int = MAX_NODE_SIZE
) -> DataFrame:
    """Return edges (`left`, `right`) between distinct values of the `fingerprint` column.

    The edges form the same connected components as all pairs within `max_distance` bits. Each task emits a spanning
    forest of the pairs it finds, so a dense cluster produces one edge per member rather than one per pair.
    """
    spark = fingerprints.sparkSession
    pairs = create_small_table(spark, [(0, 0, 0)], f"{_EDGE_SCHEMA}, errors int")
    edge_dfs = [create_small_table(spark, [], _EDGE_SCHEMA)]
    for depth in range(_LEVELS_PER_STEP, BITS + 1, _LEVELS_PER_STEP):
        node_members = fingerprints.select(
            "fingerprint", _prefix("fingerprint", depth).alias("node")
        )
        children = _expand_node_pairs(
            pairs, node_members.groupBy("node").count(), depth, max_distance
        )
        pairs = materialize(children.withColumn("small", col("size") <= max_node_size))
        small_count, large_count = pairs.selectExpr(
            "count_if(small)", "count_if(NOT small)"
        ).first()
        if small_count:
            edge_dfs.append(
                _traverse_in_tasks(
                    pairs.filter("small"), node_members, depth, max_distance
                )
            )
        if not large_count:
            break
        pairs = pairs.filter("NOT small")
        fingerprints = materialize(_get_descendant_fingerprints(pairs, node_members))
    return reduce(DataFrame.union, edge_dfs)


def _prefix(column: str, depth: int) -> Column:
    """Keep the top `depth` bits of a value and zero the rest."""
    return col(column).bitwiseAND(
        lit(-1 << (BITS - depth) if depth else 0).cast("bigint")
    )


def _expand_node_pairs(
    pairs: DataFrame, nodes: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Expand `pairs` into their descendant node pairs at `depth`, keeping those within `max_distance`."""
    joined = pairs.selectExpr("left AS left_parent", "right AS right_parent", "errors")
    for side in ("left", "right"):
        parent = _prefix("node", depth - _LEVELS_PER_STEP).alias(f"{side}_parent")
        children = nodes.select(
            parent, col("node").alias(side), col("count").alias(f"{side}_size")
        )
        joined = joined.join(children, f"{side}_parent")
    child_pairs = joined.selectExpr(
        "left",
        "right",
        "errors + bit_count((left ^ left_parent) ^ (right ^ right_parent)) AS errors",
        "greatest(left_size, right_size) AS size",
    )
    return child_pairs.filter(
        (col("left") <= col("right")) & (col("errors") <= max_distance)
    )


def _get_descendant_fingerprints(
    pairs: DataFrame, node_members: DataFrame
) -> DataFrame:
    """Return the fingerprints under any node that appears in `pairs`."""
    nodes = pairs.select(explode(array("left", "right")).alias("node")).distinct()
    return LookupTable(nodes, ["node"]).attach_to(node_members, "left_semi")


def _traverse_in_tasks(
    pairs: DataFrame, node_members: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    leaves = (
        _get_descendant_fingerprints(pairs, node_members)
        .groupBy("node")
        .agg(collect_list("fingerprint").alias("leaves"))
    )
    for side in ("left", "right"):
        pairs = pairs.join(leaves.toDF(side, f"{side}_leaves"), side)
    return pairs.mapInArrow(
        partial(_link_node_pairs, depth=depth, max_distance=max_distance), _EDGE_SCHEMA
    )


def _link_node_pairs(batches: Batches, depth: int, max_distance: int) -> Batches:
    for batch in batches:
        for left, right, distance in zip(
            batch["left_leaves"], batch["right_leaves"], batch["errors"]
        ):
            left, right = (
                side.values.to_numpy().view(np.uint64) for side in (left, right)
            )
            leaves = np.union1d(left, right)
            # Each node is a contiguous range of the sorted leaves; a self-pair uses the full range on both sides.
            lower, upper = sorted((left, right), key=np.min)
            root_pair = np.array(
                [
                    [0],
                    [len(lower)],
                    [len(leaves) - len(upper)],
                    [len(leaves)],
                    [distance.as_py()],
                ],
                np.int32,
            )
            edges = np.empty((2, 0), np.int64)
            for matches in _traverse_node_pair(leaves, root_pair, depth, max_distance):
                edges = np.stack(
                    compute_spanning_edges(len(leaves), *np.hstack([edges, matches]))
                )
            yield pa.record_batch(list(leaves.view(np.int64)[edges]), ["left", "right"])


def _traverse_node_pair(
    leaves: np.ndarray, root_pair: np.ndarray, depth: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the indices of leaf pairs under `root_pair` that are within `max_distance`, as two-row arrays.

    A node pair is a column of five integers: the left node's start and stop in the sorted leaves, the right node's
    start and stop, and the accumulated distance. Chunks of pairs are traversed depth-first to bound memory.
    """
    prefix_sums_by_depth: dict[int, np.ndarray] = {}
    stack = [(depth, root_pair)]
    while stack:
        depth, pairs = stack.pop()
        # When both nodes hold a single leaf there is no more branching, so compare the remaining bits at once.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        leaf_pairs = pairs[[0, 2]].compress(
            is_leaf_pair & (pairs[0] != pairs[2]), axis=1
        )
        is_match = (
            np.bitwise_count(leaves[leaf_pairs[0]] ^ leaves[leaf_pairs[1]])
            <= max_distance
        )
        if is_match.any():
            yield leaf_pairs[:, is_match]
        if is_leaf_pair.all():
            continue
        if depth not in prefix_sums_by_depth:
            prefix_sums_by_depth[depth] = np.append(
                0, np.cumsum((leaves >> (BITS - 1 - depth)) & 1)
            ).astype(np.int32)
        children = _child_pairs(
            pairs.compress(~is_leaf_pair, axis=1),
            prefix_sums_by_depth[depth],
            max_distance,
        )
        chunk_starts = range(0, children.shape[1], _PAIRS_PER_CHUNK)
        stack += [
            (depth + 1, children[:, start : start + _PAIRS_PER_CHUNK])
            for start in chunk_starts
        ]


def _child_pairs(
    pairs: np.ndarray, bit_prefix_sums: np.ndarray, max_distance: int
) -> np.ndarray:
    """Split both nodes of each pair on the next bit, and keep the combinations within `max_distance`."""

    def split_node(
        start: np.ndarray, stop: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        split_index = stop - (bit_prefix_sums[stop] - bit_prefix_sums[start])
        return [(start, split_index), (split_index, stop)]

    left_children = split_node(pairs[0], pairs[1])
    right_children = split_node(pairs[2], pairs[3])
    valid_pairs = []
    for left_bit, right_bit in product((0, 1), repeat=2):
        child = np.stack(
            [
                *left_children[left_bit],
                *right_children[right_bit],
                pairs[4] + (left_bit ^ right_bit),
            ]
        )
        is_valid = (
            (child[0] < child[1])
            & (child[2] < child[3])
            & (child[0] <= child[2])
            & (child[4] <= max_distance)
        )
        valid_pairs.append(child.compress(is_valid, axis=1))
    return np.hstack(valid_pairs)

"""Count the examples that reach each node of a tree ensemble.

Examples with identical features are aggregated first. Each task then runs its partition through all trees and
emits one row of counts per node, so the shuffle scales with model size rather than examples times trees. When
the trees share a trunk, each task holds one region's examples and traverses only that region's branches.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, when

from modelyard.functions.batches import (
    expand_ranges,
    flatten_values,
    list_lengths,
    to_matrix,
)
from modelyard.operators.boosting.branches import apply_by_region, left_to_right
from modelyard.operators.boosting.cells import count_by_value
from modelyard.operators.boosting.model import (
    BoostedTrees,
    apply_page,
    packed,
    tree_pages,
    trees_in,
    unpack,
)
from modelyard.operators.boosting.trees import LEAF, Tree
from modelyard.operators.unions import union_by_name

NODE_COUNT_COLUMNS = ("tree_no", "node_no", "positives", "negatives")
NODE_COUNT_SCHEMA = "tree_no int, node_no int, positives long, negatives long"


def audit_nodes(model: BoostedTrees, examples: DataFrame, label: str) -> DataFrame:
    """Return one row per ``tree_no`` and ``node_no``, counting the ``examples`` and ``positives`` reaching it.

    An internal node routes an example to ``left_node`` if its ``feature`` is at most ``threshold``, or is
    missing and ``missing_left`` is true, and otherwise to ``right_node``. A leaf has no split, only a
    ``leaf_value``, which is its contribution to the log-odds.
    """
    label_counts = count_by_value(examples, model.features, label)
    vectors = label_counts.select(
        array(*model.features).alias("vector"), "positives", "negatives"
    )
    if model.trunk is None:
        count_labels = partial(_count_node_labels, vectors, width=len(model.features))
        node_counts = union_by_name(
            [apply_page(page, count_labels) for page in tree_pages(model.trees)]
        )
    else:
        node_counts = _count_node_labels_by_region(vectors, model)

    @arrow_udf("double")
    def next_down(thresholds: pa.Array) -> pa.Array:
        return pa.array(
            np.nextafter(thresholds.to_numpy(zero_copy_only=False), -np.inf),
            from_pandas=True,
        )

    is_missing_split = col("tests_absence")
    return (
        model.splits()
        .join(node_counts, ["tree_no", "node_no"], "left")
        .fillna(0, NODE_COUNT_COLUMNS[2:])
        .select(
            "tree_no",
            "node_no",
            "feature",
            when(is_missing_split, sys.float_info.max)
            .otherwise(next_down("threshold"))
            .alias("threshold"),
            (~is_missing_split).alias("missing_left"),
            "left_node",
            "right_node",
            "leaf_value",
            (col("positives") + col("negatives")).alias("examples"),
            "positives",
        )
    )


def _count_node_labels(vectors: DataFrame, shared: Broadcast, width: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = unpack(shared)
        for (tree_no, _), totals in zip(trees, _traverse_trees(batches, trees, width)):
            yield _to_count_batch(tree_no, totals)

    partial_counts = vectors.mapInArrow(count_partition, NODE_COUNT_SCHEMA)
    return (
        partial_counts.groupBy(*NODE_COUNT_COLUMNS[:2])
        .sum(*NODE_COUNT_COLUMNS[2:])
        .toDF(*NODE_COUNT_COLUMNS)
    )


def _count_node_labels_by_region(vectors: DataFrame, model: BoostedTrees) -> DataFrame:
    trunk, width = model.trunk, len(model.features)
    internal_nodes = np.flatnonzero(trunk.feature != LEAF)
    positions = left_to_right(trunk)

    def count_region(rows: pa.Table, branches: pa.Table) -> pa.Table:
        totals = _traverse_trees(rows.to_batches(), trees_in(branches), width)
        branch_info = branches.select(["node", "tree_no", "depth"]).sort_by("tree_no")
        return branch_info.append_column(
            "totals", pa.array([counts.ravel() for counts in totals])
        )

    def merge_tree_counts(partials: pa.Table) -> pa.Table:
        sizes = list_lengths(partials["depth"])
        counts = flatten_values(partials["totals"]).reshape(-1, 2)
        regions = partials["node"].to_numpy()
        trunk_counts = np.zeros((len(positions), 2), np.int64)
        np.add.at(trunk_counts, regions, counts[np.cumsum(sizes) - sizes])
        # Nodes are numbered in level order. Slices of the same region share keys, so their counts are summed.
        depths = np.append(
            trunk.depth[internal_nodes], flatten_values(partials["depth"])
        )
        trunk_nodes = np.append(internal_nodes, np.repeat(regions, sizes))
        offsets = np.append(
            np.zeros_like(internal_nodes), expand_ranges(np.zeros_like(sizes), sizes)
        )
        keys, node_ids = np.unique_inverse(
            (depths * len(positions) + positions[trunk_nodes]) * sizes.max() + offsets
        )
        totals = np.zeros((len(keys), 2), np.int64)
        np.add.at(
            totals,
            node_ids,
            np.concatenate(
                [_propagate_counts(trunk, trunk_counts)[internal_nodes], counts]
            ),
        )
        return pa.table(_to_count_batch(partials["tree_no"][0].as_py(), totals))

    schema = "node long, tree_no long, depth array<short>, totals array<long>"
    partial_counts = apply_by_region(
        vectors, "vector", trunk, packed(model.trees), count_region, schema
    )
    return partial_counts.groupBy("tree_no").applyInArrow(
        merge_tree_counts, NODE_COUNT_SCHEMA
    )


def _traverse_trees(
    batches: Iterable[pa.RecordBatch], trees: Sequence[tuple[int, Tree]], width: int
) -> list:
    """Return the positive and negative counts at every node of each tree."""
    leaf_counts = [np.zeros((len(tree.value), 2), np.int64) for _, tree in trees]
    for batch in batches:
        matrix = to_matrix(batch["vector"], width)
        counts = np.column_stack(batch.select(NODE_COUNT_COLUMNS[2:]).columns)
        for (_, tree), totals in zip(trees, leaf_counts):
            np.add.at(
                totals,
                tree._replace(value=np.arange(len(totals))).predict(matrix),
                counts,
            )
    return [
        _propagate_counts(tree, totals) for (_, tree), totals in zip(trees, leaf_counts)
    ]


def _to_count_batch(tree_no: int, totals: np.ndarray) -> pa.RecordBatch:
    node_ids = np.arange(len(totals), dtype=np.int32)
    return pa.record_batch(
        [np.full_like(node_ids, tree_no), node_ids, *totals.T], NODE_COUNT_COLUMNS
    )


def _propagate_counts(tree: Tree, totals: np.ndarray) -> np.ndarray:
    """Set each internal node's totals to the sum of its two children, bottom-up and in place."""
    internal_nodes = np.flatnonzero(tree.feature != LEAF)
    for depth in reversed(range(tree.depth[-1])):
        ranks = np.flatnonzero(tree.depth[internal_nodes] == depth)
        totals[internal_nodes[ranks]] = totals[2 * ranks + 1] + totals[2 * ranks + 2]
    return totals

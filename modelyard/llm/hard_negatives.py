"""Hard negative mining: find rows with a different label that score close to an anchor's top positives.

Vectors are quantized to integers, so scores and ties are deterministic across machines. Rows are sharded in
label order, with one cover tree per shard. An anchor's positives are searched only in the shards that contain
its label. Each positive then defines a score window, which is searched in every shard whose bounding ball
allows a score in that window. The search is exact.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    floor,
    greatest,
    least,
    lit,
    size,
    sqrt,
    struct,
    transform,
    zip_with,
)

from modelyard.functions.arrays import squared_norm
from modelyard.functions.batches import list_lengths
from modelyard.llm.cover_tree import (
    NO_SCORE,
    DISTANCE_TOLERANCE,
    CoverTree,
    TreeNodes,
    build_tree_nodes,
)
from modelyard.llm.expressions import let
from modelyard.llm.shards import Shards, to_padded_matrix
from modelyard.operators.ordering import top_n_per_key
from modelyard.operators.skew import broadcast_if_small, lookup_join
from modelyard.sources.folders import materialise, scratch_path

MAX_SCORE = 2**63 - 2**20
WINDOWS_PER_TRAVERSAL = 1024
MAX_BROADCAST_VALUES = 8_000_000

# Each row is a leaf of its `home` node and the centre of zero or more nodes.
# The bounding ball is stored on the first row of each shard.
TREE_SCHEMA = (
    "home int, centre_of array<struct<node: int, parent: int, radius: double>>, "
    "ball struct<centre: array<double>, radius: double>"
)
MATCH_SCHEMA = (
    "query_id long, positive_id long, positive_score long, vec_id long, score long"
)


@dataclass(frozen=True)
class MiningSettings:
    """Settings for hard negative mining.

    Each anchor gets up to ``positives`` positives. Each positive gets up to ``negatives`` negatives that score
    between ``min_percent`` and ``max_percent`` of its own score.

    A component x is quantized to floor(``scale`` * x). The result does not depend on ``rows_per_shard``.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100
    scale: int = 256
    rows_per_shard: int = 8192

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale, self.rows_per_shard) < 1:
            raise ValueError("the counts and the scale must be positive")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Mine training triplets for the anchors among rows of ``vec_id``, ``embedding`` and ``label``.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Scores are inner products with the anchor, ranked in descending order with ties broken
    by the smaller id. Window bounds are inclusive. A positive that scores below zero has an empty window.

    A row is dropped if its id, label or vector is null, if a component is null or not finite, or if its
    squared norm overflows 64 bits. Rows are deduplicated by id, keeping the first by label and then by vector.
    Short vectors, including empty ones, are zero-padded. Other columns are ignored, and empty input
    produces an empty result.
    """
    quantized = _quantize_embeddings(embeddings, is_anchor, settings)
    tree_path = scratch_path(embeddings.sparkSession, "trees")
    trees = Shards.build(
        quantized,
        ["label", "vec_id"],
        settings.rows_per_shard,
        _build_tree_columns,
        TREE_SCHEMA,
        tree_path,
    )
    anchors = trees.rows.filter("is_anchor").select(
        col("vec_id").alias("query_id"), "label", "vector"
    )

    def search(shard_queries: DataFrame, same_label: bool, count: int) -> DataFrame:
        matches = trees.search(
            shard_queries,
            partial(_search_tree, same_label=same_label, count=count),
            MATCH_SCHEMA,
        )
        return top_n_per_key(
            matches,
            ["query_id", "positive_id"],
            [desc("score"), "vec_id"],
            count,
            "rank",
        )

    unbounded_window = _score_window(
        col("query_id"), lit(0), lit(-MAX_SCORE), lit(MAX_SCORE)
    )
    label_shards = materialise(trees.rows.select("label", "shard").distinct())
    positive_queries = lookup_join(anchors, label_shards, ["label"], ["query_id"])
    positives = search(
        positive_queries.withColumn("windows", array(unbounded_window)),
        True,
        settings.positives,
    )

    one_percent = col("score").cast("decimal(19, 0)") / 100
    low = ceil(one_percent * settings.min_percent)
    high = floor(one_percent * settings.max_percent)
    windows = collect_list(_score_window(col("vec_id"), col("score"), low, high)).alias(
        "windows"
    )
    negative_queries = materialise(
        anchors.join(positives.groupBy("query_id").agg(windows), "query_id")
    )
    return search(
        _route_anchors_to_shards(negative_queries, trees), False, settings.negatives
    ).select(
        col("query_id").alias("anchor_id"),
        "positive_id",
        "rank",
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, settings: MiningSettings
) -> DataFrame:
    # Flooring adds less than 1 to each component's magnitude. The norm check also filters out null and NaN.
    norm_bound = sqrt(squared_norm("embedding")) * settings.scale + sqrt(
        size("embedding")
    )
    valid_df = embeddings.filter(
        col("label").isNotNull() & (norm_bound < MAX_SCORE**0.5)
    )
    vector = transform(
        "embedding", lambda value: floor(value.cast("double") * settings.scale)
    )
    return valid_df.select(
        col("vec_id").cast("long"),
        "label",
        vector.alias("vector"),
        is_anchor.alias("is_anchor"),
    )


def _score_window(
    positive_id: Column, score: Column, low: Column, high: Column
) -> Column:
    def clamp(bound: Column) -> Column:
        return greatest(least(bound, lit(MAX_SCORE)), lit(-MAX_SCORE)).cast("long")

    positive_fields = [
        positive_id.alias("positive_id"),
        score.cast("long").alias("positive_score"),
    ]
    return struct(*positive_fields, clamp(low).alias("low"), clamp(high).alias("high"))


def _route_anchors_to_shards(anchors: DataFrame, trees: Shards) -> DataFrame:
    """Pair each anchor with each shard, pruning shards whose score bounds overlap none of its windows."""
    balls = materialise(trees.rows.dropna(subset="ball").select("shard", "ball.*"))
    dim = balls.agg(F.max(size("centre"))).first()[0] or 1
    shard_queries = trees.to_every_shard(anchors).join(
        broadcast_if_small(balls, MAX_BROADCAST_VALUES // dim), "shard"
    )
    products = zip_with("vector", "centre", lambda x, y: coalesce(x * y, lit(0.0)))
    centre_score = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    score_range = struct(
        centre_score.alias("middle"),
        (sqrt(squared_norm("vector")) * col("radius")).alias("reach"),
    )

    def overlaps_any_window(scores: Column) -> Column:
        min_score = scores["middle"] - scores["reach"]
        max_score = scores["middle"] + scores["reach"]
        return exists(
            "windows",
            lambda window: (window["low"] <= max_score) & (window["high"] >= min_score),
        )

    return shard_queries.filter(let(score_range, overlaps_any_window)).drop(
        "centre", "radius"
    )


def _bounding_ball(points: np.ndarray) -> dict:
    """Return a ball centred on the mean that contains all points, padded for floating-point error."""
    centre = points.mean(axis=0)
    radius = np.linalg.norm(points - centre, axis=1).max()
    return {
        "centre": centre,
        "radius": radius + DISTANCE_TOLERANCE * (radius + np.linalg.norm(centre)),
    }


def _build_tree_columns(shard: pa.Table) -> dict[str, pa.Array]:
    points = to_padded_matrix(shard["vector"])
    nodes, home_nodes = build_tree_nodes(points)
    order = np.argsort(nodes.centre, kind="stable").astype(np.int32)
    fields = [order, nodes.parent[order].astype(np.int32), nodes.radius[order]]
    offsets = np.searchsorted(nodes.centre[order], np.arange(len(shard) + 1)).astype(
        np.int32
    )
    node_structs = pa.StructArray.from_arrays(fields, ["node", "parent", "radius"])
    ball = pa.array([_bounding_ball(points), *[None] * (len(shard) - 1)])
    return {
        "home": pa.array(home_nodes),
        "centre_of": pa.ListArray.from_arrays(offsets, node_structs),
        "ball": ball,
    }


def _read_tree(shard: pa.Table) -> CoverTree:
    node_ids, parents, radii = (
        field.to_numpy() for field in pc.list_flatten(shard["centre_of"]).flatten()
    )
    centres = np.repeat(np.arange(len(shard)), list_lengths(shard["centre_of"]))
    order = np.argsort(node_ids)
    nodes = TreeNodes(centres[order], parents[order], radii[order])
    return CoverTree(to_padded_matrix(shard["vector"]), nodes, shard["home"].to_numpy())


def _search_tree(
    anchors: pa.Table, shard: pa.Table, same_label: bool, count: int
) -> pa.Table:
    """Return the shard's top ``count`` rows in each anchor's score windows, excluding the anchor itself.

    Matches have the anchor's label if ``same_label`` is true, and a different label otherwise.
    """
    tree = _read_tree(shard)
    vec_ids = shard["vec_id"].to_numpy()
    anchor_ids = anchors["query_id"].to_numpy()
    dim = tree.points.shape[1]
    unique_labels = shard["label"].unique()
    vectors = to_padded_matrix(anchors["vector"], dim)[:, :dim]
    anchor_labels, point_labels = (
        pc.index_in(table["label"], unique_labels).fill_null(-1).to_numpy()
        for table in (anchors, shard)
    )
    positive_ids, positive_scores, low, high = pc.list_flatten(
        anchors["windows"]
    ).flatten()
    window_to_anchor = np.repeat(
        np.arange(len(anchors)), list_lengths(anchors["windows"])
    )

    def search_batch(start: int) -> pa.Table:
        batch = slice(start, start + WINDOWS_PER_TRAVERSAL)

        def is_eligible(windows: np.ndarray, points: np.ndarray) -> np.ndarray:
            anchor_idx = window_to_anchor[batch][windows, None]
            labels_match = anchor_labels[anchor_idx] == point_labels[points]
            return (
                labels_match & (anchor_ids[anchor_idx] != vec_ids[points])
                if same_label
                else ~labels_match
            )

        top_k = tree.search(
            vectors[window_to_anchor[batch]],
            low[batch].to_numpy(),
            high[batch].to_numpy(),
            is_eligible,
            count,
        )
        has_match = top_k.scores != NO_SCORE
        windows = start + has_match.nonzero()[0]
        return pa.table(
            {
                "query_id": anchor_ids[window_to_anchor[windows]],
                "positive_id": positive_ids.take(windows),
                "positive_score": positive_scores.take(windows),
                "vec_id": vec_ids[top_k.points[has_match]],
                "score": top_k.scores[has_match],
            }
        )

    return pa.concat_tables(
        map(search_batch, range(0, len(window_to_anchor), WINDOWS_PER_TRAVERSAL))
    )

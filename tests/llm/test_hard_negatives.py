"""Tests for the cover tree and hard negative mining against brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from modelyard.llm import jobs
from modelyard.llm.cover_tree import NO_SCORE, CoverTree, build_tree_nodes
from modelyard.llm.hard_negatives import MiningSettings, mine_hard_negatives
from modelyard.llm.shards import Shards
from modelyard.llm.sql import HARD_NEGATIVES_SQL
from tests.helpers import assert_matches_sql
from tests.llm.corpora import sort_rows
from tests.llm.vectors import INVALID_ROWS, generate_clustered_vectors, embeddings


def reference_hard_negatives(rows: list[tuple]) -> list[tuple]:
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    triplets = []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in quantized if row[0] % 10 == 0
    ):
        scored = [
            (sum(a * b for a, b in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label in quantized
        ]
        ranked = sorted(
            (row for row in scored if row[1] != anchor_id),
            key=lambda row: (-row[0], row[1]),
        )
        for pos_score, pos_id, _ in [row for row in ranked if row[2] == anchor_label][
            :5
        ]:
            negatives = [
                row
                for row in ranked
                if row[2] != anchor_label
                and 80 * pos_score <= 100 * row[0] <= 100 * pos_score
            ]
            triplets += [
                (anchor_id, pos_id, rank, neg_id, pos_score, neg_score)
                for rank, (neg_score, neg_id, _) in enumerate(negatives[:5], 1)
            ]
    return sort_rows(triplets)


def collect_hard_negatives(spark, rows: list[tuple], **settings) -> list[tuple]:
    return sort_rows(
        mine_hard_negatives(
            embeddings(spark, rows), col("vec_id") % 10 == 0, MiningSettings(**settings)
        )
    )


@pytest.mark.parametrize(
    ("width", "scale", "most_verified"), [(3, 256, 0.2), (32, 256, 0.2), (8, 1e8, 0.3)]
)
def test_cover_tree_search_is_exact_and_prunes_most_points(width, scale, most_verified):
    points = np.floor(generate_clustered_vectors(4000, width, 40, 0.15) * scale).astype(
        np.int64
    )
    points[3000:] = points[:1000]
    scores = points[:100] @ points.T
    high = np.sort(scores)[:, -30]
    low = high - np.abs(high) // 5
    top_k = CoverTree(points, *build_tree_nodes(points)).search(
        points[:100], low, high, lambda _, p: p % 3 > 0, 5
    )
    for query, query_scores in enumerate(scores):
        candidates = [
            point
            for point in range(4000)
            if point % 3 and low[query] <= query_scores[point] <= high[query]
        ]
        expected = sorted(candidates, key=lambda point: -query_scores[point])[:5]
        assert top_k.points[query][top_k.scores[query] != NO_SCORE].tolist() == expected
    assert top_k.verified < most_verified * scores.size


def test_node_bounds_cover_all_descendant_points():
    points = np.floor(generate_clustered_vectors(2000, 4, 5, 0.5) * 256).astype(
        np.int64
    )
    nodes, node_ids = build_tree_nodes(points)
    lower_bounds, upper_bounds = CoverTree(points, nodes, node_ids).bounds(
        points[:20], np.arange(len(nodes.parent))
    )
    scores = points[:20] @ points.T
    assert len(nodes.parent) > 50
    while node_ids.any():
        assert (lower_bounds[:, node_ids] <= scores).all() and (
            scores <= upper_bounds[:, node_ids]
        ).all()
        node_ids = np.maximum(nodes.parent[node_ids], 0)


def test_sharded_mining_matches_brute_force_with_skewed_labels_and_vectors(
    shuffling_spark,
):
    vectors = generate_clustered_vectors(900, 5, 8, 0.4)
    vectors[::3] = vectors[0]
    rows = [
        (n, vector, 0 if n % 2 else n % 7) for n, vector in enumerate(vectors.tolist())
    ]
    assert (
        collect_hard_negatives(shuffling_spark, rows, rows_per_shard=200)
        == reference_hard_negatives(rows)
        != []
    )


def test_prunes_most_shards_for_clustered_labels_without_losing_triplets(
    spark, monkeypatch
):
    centroids = generate_clustered_vectors(40, 16, 10, 0.2)
    vectors = np.repeat(centroids, 20, axis=0) + np.random.default_rng(1).normal(
        0, 0.1, (800, 16)
    )
    rows = [(n, vector, n // 20) for n, vector in enumerate(vectors.tolist())]
    original_search, visit_counts = Shards.search, []

    def spy_search(shards, visits_df, *args):
        visit_counts.append(visits_df.count())
        return original_search(shards, visits_df, *args)

    monkeypatch.setattr(Shards, "search", spy_search)
    assert (
        collect_hard_negatives(spark, rows, rows_per_shard=20)
        == reference_hard_negatives(rows)
        != []
    )
    assert visit_counts[-1] < 0.25 * 80 * 40


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, 0.0], 0),
        (1, [5.0], 0),
        (2, [4.0, 0.0, 9.0], 1),
        (3, [5.0, 1.0], 1),
        (4, [3.99], 1),
    ]
    rows += [
        (5, [-1.0, 0.0], 0),
        (6, [-1.0], 1),
        (10, [], 1),
        (20, [0.0, 0.0], 0),
        (30, [1.0, 2.0], 5),
    ]
    rows += [
        (40, [1e6 + 0.1, 7e5], 2),
        (41, [1e6 + 0.3, 7e5], 2),
        (42, [1e6 + 0.2, 7e5], 3),
    ]
    excluded_rows = [
        *INVALID_ROWS,
        (50, [5.0], None),
        (60, [1e30], 0),
        rows[1],
        (3, [5.0, 1.0], 2),
    ]
    actual = collect_hard_negatives(spark, rows + excluded_rows, rows_per_shard=4)
    assert actual == reference_hard_negatives(rows)
    assert [row[3] for row in actual if row[:2] == (0, 1)] == [3, 2]


def test_empty_input_returns_no_triplets(spark):
    assert collect_hard_negatives(spark, []) == []


def test_job_matches_reference_sql(spark, large_dir):
    assert_matches_sql(
        jobs.hard_negatives(spark, large_dir), HARD_NEGATIVES_SQL, large_dir
    )

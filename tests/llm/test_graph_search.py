"""Tests for the pruned graph index against per-step reference implementations and brute-force search."""

import numpy as np
import pytest
from pytest import approx

from modelyard.llm import jobs
from modelyard.llm.graph_search import GraphIndex, GraphSettings
from modelyard.llm.pruned_graph import (
    ENTRY_NODES,
    NO_NODE,
    beam_search,
    build_edges,
    robust_prune,
)
from tests.helpers import assert_rows_close, read_table_records, to_sorted_tuples
from tests.llm.vectors import INVALID_ROWS, generate_clustered_vectors, embeddings


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_nearest_neighbors(vectors: np.ndarray, query_stride: int) -> list[tuple]:
    unit_vectors, rows = units(vectors), []
    for query_id in range(0, len(vectors), query_stride):
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        neighbors = [
            int(neighbor)
            for neighbor in np.argsort(-similarities, kind="stable")
            if neighbor != query_id
        ]
        rows += [
            (query_id, rank, neighbor, similarities[neighbor])
            for rank, neighbor in enumerate(neighbors[:5], 1)
        ]
    return rows


def compute_recall(
    results: list[tuple], vectors: np.ndarray, query_stride: int
) -> float:
    ground_truth = reference_nearest_neighbors(vectors, query_stride)
    unit_vectors = units(vectors)
    assert [row[:2] for row in results] == [row[:2] for row in ground_truth]
    assert [row[3] for row in results] == approx(
        [unit_vectors[q] @ unit_vectors[v] for q, _, v, _ in results], 1e-12
    )
    return len(
        {(row[0], row[2]) for row in results}
        & {(row[0], row[2]) for row in ground_truth}
    ) / len(ground_truth)


def test_robust_prune_matches_sequential_reference():
    points = units(generate_clustered_vectors(90, 4, 3, 1.0)).astype(np.float32)
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    candidates = np.tile([*range(10, 90), NO_NODE], (10, 1))
    for node, edges in enumerate(
        robust_prune(points, np.arange(10), candidates, 9, 1.2)
    ):
        neighbors = []
        for alpha in (1.0, 1.2):
            for candidate in sorted(range(10, 90), key=distances[node].item):
                if all(
                    alpha * distances[neighbor, candidate] > distances[node, candidate]
                    for neighbor in neighbors
                ):
                    neighbors.append(candidate)
        assert edges[edges != NO_NODE].tolist() == neighbors[:9]


def test_beam_search_matches_per_query_reference_and_visits_few_nodes():
    vectors = units(generate_clustered_vectors(3020, 8, 1, 2.0)).astype(np.float32)
    queries, points = vectors[:20], vectors[20:]
    edges = build_edges(points, 8, 24, 1.2)
    assert all(node not in row for node, row in enumerate(edges))
    for query, neighbors, search_path in zip(
        queries, *beam_search(points, edges, queries, 10)
    ):
        seen, expanded, distances = set(range(ENTRY_NODES)), [], -points @ query
        while frontier := [
            node
            for node in sorted(seen, key=distances.item)[:10]
            if node not in expanded
        ]:
            expanded.append(frontier[0])
            seen |= set(edges[frontier[0]].tolist()) - {NO_NODE}
        assert neighbors.tolist() == sorted(seen, key=distances.item)[:10]
        assert search_path[search_path != NO_NODE].tolist() == expanded and len(
            seen
        ) < 0.07 * len(points)


@pytest.mark.parametrize("noise", [0.0, 0.02])
def test_duplicate_vectors_preserve_shard_balance_and_recall(spark, output, noise):
    vectors = generate_clustered_vectors(3000, 24, 30, 0.6)
    vectors[::3] = vectors[0] + noise * vectors[::3]
    df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    GraphIndex.build(
        df, output, GraphSettings(degree=16, build_width=32, rows_per_shard=1100)
    )
    index = GraphIndex.load(spark, output)
    queries_df = df.filter("vec_id % 20 = 0")
    assert to_sorted_tuples(index.shards.rows.groupBy("shard").count(), "shard") == [
        (0, 1000),
        (1, 1000),
        (2, 1000),
    ]
    assert (
        compute_recall(
            to_sorted_tuples(index.search(queries_df, width=32), "query_id", "rank"),
            vectors,
            20,
        )
        > 0.95
    )


def test_reported_recall_matches_reference(spark, output):
    vectors = generate_clustered_vectors(1000, 32, 1, 9.0)
    df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    index = GraphIndex.build(df, output, GraphSettings(degree=6))
    queries_df = df.filter("vec_id % 20 = 0")
    results = to_sorted_tuples(index.search(queries_df, width=8), "query_id", "rank")
    assert (
        0.9
        > index.recall(queries_df, width=8)
        == approx(compute_recall(results, vectors, 20))
    )


def test_probing_visits_few_shards_and_preserves_recall(spark, output):
    vectors = generate_clustered_vectors(4000, 24, 40, 0.5)
    vectors[::3] = vectors[0]
    df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    GraphIndex.build(
        df, output, GraphSettings(16, 32, rows_per_shard=100, landmarks=300)
    )
    index = GraphIndex.load(spark, output)
    queries_df = df.filter("vec_id % 20 = 0")
    assert index.visits(queries_df, probes=6).count() < 0.3 * 200 * index.shards.count
    assert (
        compute_recall(
            to_sorted_tuples(index.search(queries_df, probes=6), "query_id", "rank"),
            vectors,
            20,
        )
        > 0.95
    )


@pytest.mark.parametrize(("landmarks", "probes"), [(0, None), (3, 3)])
def test_handles_edge_case_rows(spark, output, landmarks, probes):
    rows = [
        (0, [1.0, 0.0], 0),
        (1, [2.0**700], None),
        (2, [3.0, 0.0, 4.0], 0),
        (3, [1.0], 0),
    ]
    rows += [(4, [-(2.0**-700)], 0)]
    excluded_rows = [
        *INVALID_ROWS,
        (5, [], 0),
        (6, [0.0, -0.0], 0),
        rows[0],
        (2, [4.0], 0),
    ]
    df = embeddings(spark, rows + excluded_rows)
    index = GraphIndex.build(
        df, output, GraphSettings(rows_per_shard=2, landmarks=landmarks)
    )
    results_df = index.search(df, probes=probes)
    padded_vectors = np.array(
        [[1.0, 0, 0], [1, 0, 0], [3, 0, 4], [1, 0, 0], [-1, 0, 0]]
    )
    assert_rows_close(
        to_sorted_tuples(results_df, "query_id", "rank"),
        reference_nearest_neighbors(padded_vectors, 1),
    )


@pytest.mark.parametrize(("landmarks", "probes"), [(0, None), (3, 3)])
def test_empty_index_returns_no_results(spark, output, landmarks, probes):
    index = GraphIndex.build(
        embeddings(spark, []), output, GraphSettings(landmarks=landmarks)
    )
    assert index.search(embeddings(spark, [(1, [1.0], 0)]), probes=probes).count() == 0


def test_job_meets_recall_target(spark, large_dir):
    vectors = np.array(
        [row["embedding"] for row in read_table_records(large_dir, "embeddings")]
    )
    results = to_sorted_tuples(
        jobs.nearest_embeddings(spark, large_dir), "query_id", "rank"
    )
    assert compute_recall(results, vectors, jobs.ROWS_PER_QUERY) > 0.95

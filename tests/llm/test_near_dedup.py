"""Tests for near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.llm import near_dedup
from modelyard.llm.components import connected_components
from modelyard.llm.jobs import near_duplicates
from modelyard.llm.minhash import Banding
from modelyard.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from modelyard.llm.words import RaggedArray, to_sorted_sets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    generate_text,
    read_document_rows,
)


def reference_near_dedup(rows, shingle_size, threshold_pct):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    roots = {doc_id: doc_id for doc_id, _ in rows}
    candidates = [
        (doc_id, shingles)
        for (doc_id, _), shingles in zip(rows, shingle_sets)
        if shingles and doc_id is not None
    ]
    for (id_a, a), (id_b, b) in combinations(candidates, 2):
        if 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
            if 100 * (overlap := len(a & b)) >= threshold_pct * (
                len(a) + len(b) - overlap
            ):
                min_root, max_root = sorted((roots[id_a], roots[id_b]))
                roots = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in roots.items()
                }
    return [
        (doc_id, len(shingles), roots[doc_id], doc_id == roots[doc_id])
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]


def replace_words(text, replacements):
    words = text.split()
    for position, word in replacements.items():
        words[position] = word
    return " ".join(words)


@pytest.mark.parametrize("size", [10, 100, 3000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    hashes = np.random.default_rng(0).integers(0, 2**64, (200, size), np.uint64)
    subsets = hashes[:, size // 10 :], hashes[:, : -size // 10]
    sets = [
        to_sorted_sets(RaggedArray(subset.ravel(), np.full(200, subset.shape[1])))
        for subset in subsets
    ]
    a, b = map(Banding(32, 8).signatures, sets)
    assert a.all() and (a == b).mean() == pytest.approx(0.8, abs=0.01)


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(nodes, nodes[1:]),
        *((leaf, 500) for leaf in range(100, 200)),
        (900, 900),
    ]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, parent long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    words = generate_text(30, 22).split()
    rows = EDGE_CASE_ROWS + [
        (10, "ONE"),
        (11, generate_text(4, 59_000)),
        (12, " ".join(words)),
        (13, " ".join(words[:19])),
        (14, " ".join(words[4:])),
        (15, generate_text(7, 40)),
    ]
    expected = reference_near_dedup(rows, 3, 85)
    assert [row[2] for row in expected[-6:]] == [9, 4, 12, 12, 14, 15]
    assert sort_rows(
        near_duplicate_groups(documents(spark, rows), SimilaritySettings(3, 85))
    ) == sort_rows(expected)


def test_splitting_stars_loses_no_edges_without_broadcast(shuffling_spark):
    rng = random.Random(1)
    base_text = generate_text(1, 100)
    texts = []
    for i in range(120):
        source_text = rng.choice(texts) if i % 3 == 2 else base_text
        texts.append(
            replace_words(
                source_text,
                {rng.randrange(100): f"w{i}" for _ in range(rng.randint(1, 3))},
            )
        )
    texts += [
        f"{generate_text(2, 80)} {generate_text(seed, 12)}" for seed in range(100, 140)
    ] + [texts[7]] * 80
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = reference_near_dedup(rows, 3, 85)
    assert 50 < sum(row[3] for row in expected) < 150
    actual_df = near_duplicate_groups(
        documents(shuffling_spark, rows), SimilaritySettings(3, 85, block_shingles=2000)
    )
    assert sort_rows(actual_df) == sort_rows(expected)


@pytest.mark.parametrize("pages", [300, 1200])
def test_templated_pages_near_threshold_are_replicated_to_few_tiles(
    spark, monkeypatch, pages
):
    rng, assignment_counts = random.Random(pages), []

    def spy_confirm(tiles, original_confirm=near_dedup._Tiles.confirm):
        assignment_counts.append(
            tiles.seated().agg(F.sum(F.size("tiles"))).first()[0] or 0
        )
        return original_confirm(tiles)

    suffix_lengths = [
        30,
        *(rng.choice([16, 19, 20, 20, 21, 22, 23, 25]) for _ in range(pages - 1)),
    ]
    suffixes = [
        " ".join(f"p{page}w{i}" for i in range(num_words))
        for page, num_words in enumerate(suffix_lengths)
    ]
    rows = [
        (page, f"{generate_text(1, 202)} {suffix}")
        for page, suffix in enumerate(suffixes)
    ]
    expected = reference_near_dedup(rows, 3, 85)
    assert 0.6 * pages < sum(row[3] for row in expected) < 0.9 * pages
    monkeypatch.setattr(near_dedup._Tiles, "confirm", spy_confirm)
    actual_df = near_duplicate_groups(
        documents(spark, rows), SimilaritySettings(3, 85, block_shingles=30_000)
    )
    assert sort_rows(actual_df) == sort_rows(expected)
    assert sum(assignment_counts) < 4 * pages


def test_keeps_lexicographically_first_row_for_same_id_and_text(spark):
    rows = [(1, generate_text(1, 20), source) for source in ("web", "books", "news")]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sort_rows(drop_near_duplicates(docs_df)) == [rows[1]]


def test_job_matches_brute_force(spark, sample_dir):
    assert sort_rows(near_duplicates(spark, sample_dir)) == sort_rows(
        reference_near_dedup(read_document_rows(sample_dir), 3, 85)
    )

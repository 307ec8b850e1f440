"""Tests for sequence packing, checking pieces against the tokenizers library and plans against their lower bound."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from modelyard.llm.jobs import PACKING_TOKENIZER, packed_sequences
from modelyard.llm.packing import assemble_sequences, pack_documents, pack_pieces
from modelyard.llm.packing_plan import solve_knapsack, plan_sequences
from tests.helpers import records
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, documents, read_document_rows

REFERENCE_TOKENIZER = Tokenizer.from_file(
    os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER)
)
REFERENCE_TOKENIZER.encode_special_tokens = True


def assert_packed(packed_df, rows, capacity):
    """Assert that the pieces match the tokenized rows and are packed without gaps. Return the sequence lengths."""
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids + [2],
            "<u4",
        )
        for piece, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    pieces = records(packed_df, "offset")
    sequence_lengths = defaultdict(int)
    assert sort_rows([list(piece.values())[:5] for piece in pieces]) == sort_rows(
        expected
    )
    for piece in pieces:
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert all(length <= capacity for length in sequence_lengths.values())
    return list(sequence_lengths.values())


def test_knapsack_matches_hand_computed_solution():
    best_values, chosen_lengths = solve_knapsack(np.array([0, 0, 3, 5, 0, 0, 0, 0.0]))
    assert best_values.tolist() == [0, 0, 3, 5, 6, 8, 10, 11] and chosen_lengths[
        :4
    ] == [0, 0, 2, 3]


@settings(deadline=None, max_examples=50)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24)
)
def test_plan_satisfies_demand_exactly(counts):
    plan = plan_sequences(np.array([0, *counts]))
    planned_counts = Counter()
    for pattern, num_sequences in plan:
        assert num_sequences > 0 and sum(
            length * copies for length, copies in pattern
        ) <= len(counts)
        planned_counts.update(
            {length: copies * num_sequences for length, copies in pattern}
        )
    assert planned_counts == Counter(dict(enumerate(counts, 1)))


def brute_force_min_sequences(lengths, capacity, bin_loads=()):
    """Return the minimum number of sequences by trying every assignment of pieces to sequences."""
    if not lengths:
        return len(bin_loads)
    next_states = {
        tuple(sorted([*bin_loads[:i], load + lengths[0], *bin_loads[i + 1 :]]))
        for i, load in enumerate([*bin_loads, 0])
        if load + lengths[0] <= capacity
    }
    return min(
        brute_force_min_sequences(lengths[1:], capacity, state) for state in next_states
    )


def test_small_plans_are_within_one_sequence_of_optimal():
    rng = np.random.default_rng(0)
    optimality_gaps = []
    for _ in range(40):
        lengths = sorted(rng.integers(3, 20, 10).tolist(), reverse=True)
        num_sequences = sum(
            count for _, count in plan_sequences(np.bincount(lengths, minlength=31))
        )
        optimality_gaps.append(num_sequences - brute_force_min_sequences(lengths, 30))
    assert set(optimality_gaps) <= {0, 1} and sum(optimality_gaps) <= 4


def test_plan_is_near_optimal_on_best_fit_decreasing_worst_case():
    # Classic bin packing worst case: the optimum is 9,000 sequences, but best-fit decreasing uses 11,000.
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = 6000, 6000, 6000, 12000
    assert sum(count for _, count in plan_sequences(demand)) <= 9100


def test_packs_and_assembles_edge_case_rows(spark):
    rows = EDGE_CASE_ROWS + [(20 + extra, " a" * (62 + extra)) for extra in range(3)]
    packed_df = pack_documents(
        documents(spark, rows), PACKING_TOKENIZER, capacity=64, keep_ids=True
    )
    assert_packed(packed_df, rows, 64)
    sequences = {
        row["sequence_id"]: row["ids"] for row in records(assemble_sequences(packed_df))
    }
    for piece in records(packed_df):
        assert (
            sequences[piece["sequence_id"]][piece["offset"] :][: piece["length"]]
            == piece["ids"]
        )


def test_preserves_input_columns_that_collide_with_internal_names(spark):
    pieces_df = spark.range(3).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "0 AS ids_crc32",
        "2 AS length",
        "id + 7 AS position",
        "'x' AS copies",
    )
    packed_df = pack_pieces(pieces_df, capacity=4).select(
        "position", "copies", "offset"
    )
    assert [row[:2] for row in sort_rows(packed_df)] == [(7, "x"), (8, "x"), (9, "x")]


def test_rejects_tokenizer_that_modifies_text(spark):
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), "word_bpe_49k.json")


def test_job_meets_packing_efficiency_target(spark, sample_dir):
    sequence_lengths = assert_packed(
        packed_sequences(spark, sample_dir), read_document_rows(sample_dir), 1024
    )
    assert sum(sequence_lengths) >= 0.995 * 1024 * len(sequence_lengths)

"""Test spelling variant grouping against a brute-force all-pairs reference. All misspellings are synthetic."""

import random
import re
from collections import Counter

import pytest

from modelyard.llm import jobs, permuterm
from modelyard.llm.spelling import SpellingRules, group_spellings, word_occurrences
from modelyard.llm.sql import SPELLING_VARIANTS_SQL
from tests.helpers import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, documents


def is_one_edit_apart(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    prefix_length = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return (
        a[prefix_length + (len(a) >= len(b)) :]
        == b[prefix_length + (len(b) >= len(a)) :]
    )


def reference_spelling_groups(texts: list, min_length: int = 7) -> list[tuple]:
    tokens = (
        token for text in texts for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = Counter(token.encode().lower().decode() for token in tokens)
    vocab = {
        word: n for word, n in counts.items() if len(word) >= min_length and n >= 2
    }
    neighbours = {
        word: sorted(other for other in vocab if is_one_edit_apart(word, other))
        for word in vocab
    }
    top_neighbours = {
        word: max(others, key=vocab.get)
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: candidate
        for word, candidate in top_neighbours.items()
        if vocab[candidate] >= 10 * vocab[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            vocab.get(corrections.get(w)),
        )
        for w, n in vocab.items()
    ]


def grouped(spark, rows, rules=SpellingRules()):
    return sort_rows(
        group_spellings(word_occurrences(documents(spark, rows), rules), rules)
    )


@pytest.mark.parametrize("longest_spelled", [64, 3])
def test_dense_vocabulary_matches_brute_force(spark, monkeypatch, longest_spelled):
    monkeypatch.setattr(permuterm, "LONGEST_SPELLED", longest_spelled)
    rng = random.Random(1)
    words = ["".join(rng.choices("aAbéÉ", k=rng.randint(1, 6))) for _ in range(700)]
    rows = [
        (doc_id, f"{word}, " * rng.choice([1, 2, 2, 3, 20, 200]))
        for doc_id, word in enumerate(words)
    ]
    expected = reference_spelling_groups([text for _, text in rows], min_length=1)
    assert any(correction not in (None, root) for _, correction, root, *_ in expected)
    assert grouped(spark, rows, SpellingRules(min_length=1)) == sort_rows(expected)


def test_handles_edge_case_rows_ties_correction_chains_and_long_words(shuffling_spark):
    long_word = "abcde" * 20_000
    counts = {
        "necessary": 200,
        "necessaey": 200,
        "necesary": 20,
        "necesry": 2,
        "necessay": 20,
    }
    counts |= {"nexessary": 21, "solitary": 1}
    counts |= {
        long_word: 20,
        long_word[:50_000] + long_word[50_001:]: 2,
        "x" + long_word[1:]: 3,
    }
    rows = [row for row in EDGE_CASE_ROWS if row[0] != 4] + [
        (10, f"{word}\n" * n) for word, n in counts.items()
    ]
    actual = grouped(shuffling_spark, rows)
    assert actual == sort_rows(reference_spelling_groups([text for _, text in rows]))
    assert ("necesry", "necesary", "necessary", 2, 1, 20) in actual
    assert ("necessay", "necessaey", "necessaey", 20, 2, 200) in actual


def test_job_matches_reference_sql_on_sample_documents(spark, sample_dir):
    assert_matches_sql(
        jobs.spelling_variants(spark, sample_dir), SPELLING_VARIANTS_SQL, sample_dir
    )


def test_empty_or_invalid_input_returns_no_rows(spark):
    assert grouped(spark, []) == []
    occurrences_df = spark.createDataFrame(
        [(None, 1), ("with\0nul", 1)] * 2, "word string, n int"
    )
    assert group_spellings(occurrences_df).count() == 0

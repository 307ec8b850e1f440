"""Test secret span detection against a Python regex reference. All credentials here are fake."""

import hashlib
import math
import random
import re
import string
import uuid
from collections import Counter
from itertools import pairwise

import pytest

from modelyard.llm.jobs import secret_spans
from tests.helpers import records
from tests.llm.corpora import read_document_rows

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
HEX_SECRET = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP7Q" * 2


def reference_base_spans(text):
    rules = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_markov_model(samples):
    """Return a transition probability function that averages character and character-class bigram models."""
    char_classes = (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        "+/_-",
    )
    char_to_class = {char: members for members in char_classes for char in members}
    bigrams = [bigram for sample in samples for bigram in pairwise(sample)]
    counts = Counter(bigrams) + Counter(
        (char_to_class[a], char_to_class[b]) for a, b in bigrams
    )
    totals = Counter(a for a, _ in bigrams) + Counter(
        char_to_class[a] for a, _ in bigrams
    )

    def transition_probability(a, b):
        class_prob = (
            (counts[char_to_class[a], char_to_class[b]] + 1)
            / (totals[char_to_class[a]] + 4)
            / len(char_to_class[b])
        )
        return ((counts[a, b] + class_prob) / (totals[a] + 1) + class_prob) / 2

    return transition_probability


def test_job_reports_all_base_spans_and_none_for_clean_documents(spark, sample_dir):
    actual_rows = records(secret_spans(spark, sample_dir), "doc_id")
    for row, (_, text) in zip(
        actual_rows, sorted(read_document_rows(sample_dir)), strict=True
    ):
        expected_spans = [
            ":".join(map(str, span)) for span in reference_base_spans(text)
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span[:6] not in ("", "random")
        ] == expected_spans
        assert bool(row["spans"]) == bool(expected_spans)
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(
                span.startswith(kind) for span in expected_spans
            )

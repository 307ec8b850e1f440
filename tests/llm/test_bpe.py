"""Tests for byte-level BPE, covering parity with tiktoken and the monoid laws."""

import base64
import hashlib
import os
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm.bpe import BytePairCodec, BytePairMonoid, pinned_split_pattern
from modelyard.llm.chunks import SPLIT_PATTERN
from modelyard.llm.jobs import MULTILINGUAL_RANKS, token_round_trip
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, documents, read_document_rows

RANK_FILE_LINES = (
    Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS).read_bytes().splitlines()
)
RANKS = {
    base64.b64decode(token): int(rank)
    for token, rank in map(bytes.split, RANK_FILE_LINES)
}
REFERENCE_ENCODING = tiktoken.Encoding(
    "test", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
MONOID = BytePairMonoid(RANKS, pinned_split_pattern())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("aehst'l 19.\n\t\x1c\x85  　éßд漢😀", max_size=60), max_size=4))
def test_encoding_matches_tiktoken(texts):
    encoded = MONOID.encode_texts(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded.each()] == [
        REFERENCE_ENCODING.encode_ordinary(text) for text in texts
    ]
    assert MONOID.decode_texts(encoded).to_pylist() == [text.encode() for text in texts]


def test_split_pattern_matches_tiktoken_for_every_code_point():
    # With these ranks, a marker merges with the next byte only if the split pattern puts both in the same chunk.
    merges = [bytes([marker, byte]) for marker in b"a1!" for byte in range(256)]
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([byte]) for byte in range(256)] + merges)
    }
    probe_encoding = tiktoken.Encoding(
        "probe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    code_points = [*range(0x80, 0xD800), *range(0xE000, 0x110000)]
    pattern = re.compile(pinned_split_pattern())
    for marker in "a1!":
        ids = probe_encoding.encode_ordinary(
            "".join(f"{marker}{chr(code_point)}\n" for code_point in code_points)
        )
        is_merged = [
            token >= 256 for token in ids if token >= 256 or token == ord(marker)
        ]
        assert is_merged == [
            pattern.match(marker + chr(code_point)).end() == 2
            for code_point in code_points
        ]
    recent_unicode_text = "a\u0558's"
    assert MONOID.encode_texts(
        pa.array([recent_unicode_text])
    ).values.tolist() == REFERENCE_ENCODING.encode_ordinary(recent_unicode_text)


@pytest.mark.parametrize("seed", range(20))
def test_join_is_associative_and_matches_full_encoding_for_random_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = {
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))): None for _ in range(40)
    }
    tokens = [bytes([byte]) for byte in range(256)] + list(merged_tokens)
    monoid = BytePairMonoid({token: rank for rank, token in enumerate(tokens)}, ".+")
    for _ in range(50):
        parts = [bytes(rng.choices(b"ab", k=rng.randint(0, 40))) for _ in range(3)]
        a, b, c = map(monoid.encode, parts)
        expected = monoid.merge_greedily(b"".join(parts))
        assert (
            monoid.join(monoid.join(a, b), c)
            == monoid.join(a, monoid.join(b, c))
            == expected
        )


@pytest.mark.parametrize(
    "text",
    [" " + "a" * 30_001, "ab" * 9_999, " " * 5_000 + "x", "漢字かな" * 3_000],
    ids=len,
)
def test_long_unsplit_runs_match_tiktoken(text):
    assert MONOID.encode_texts(
        pa.array([text])
    ).values.tolist() == REFERENCE_ENCODING.encode_ordinary(text)


def test_decode_rejects_unknown_token_ids():
    for unknown_id in (-1, len(RANKS)):
        with pytest.raises(ValueError):
            MONOID.decode(np.array([5, unknown_id]))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_dataframe_encode_decode_round_trip(spark, rows):
    codec = BytePairCodec.from_ranks(spark, MULTILINGUAL_RANKS)
    encoded_df = codec.encode(documents(spark, rows))
    assert sort_rows(encoded_df) == sort_rows(
        [
            (doc_id, REFERENCE_ENCODING.encode_ordinary(text or ""))
            for doc_id, text in rows
        ]
    )
    decoded_rows = [
        (doc_id, bytes(content))
        for doc_id, content in codec.decode(encoded_df).collect()
    ]
    assert sort_rows(decoded_rows) == sort_rows(
        [(doc_id, (text or "").encode()) for doc_id, text in rows]
    )


def test_job_digests_match_tiktoken(spark, sample_dir):
    def build_expected_row(doc_id, text):
        ids = np.array(REFERENCE_ENCODING.encode_ordinary(text), "<u4")
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [build_expected_row(*row) for row in read_document_rows(sample_dir)]
    assert sort_rows(token_round_trip(spark, sample_dir)) == sort_rows(expected)

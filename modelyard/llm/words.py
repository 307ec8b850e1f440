"""Tokenisation and 64-bit hashing of words and shingles for batches of texts within a task."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from modelyard.functions.batches import expand_ranges, list_lengths, find_run_starts

SLICE_BYTES = 2 << 20


class RaggedArray(NamedTuple):
    """Variable-length rows, one per text, stored as flat values plus a count per row."""

    values: np.ndarray
    counts: np.ndarray

    def offsets(self) -> np.ndarray:
        """Return the start offset of each row, followed by the end offset of the last."""
        return np.concatenate([[0], np.cumsum(self.counts)])

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def each(self) -> Iterator[np.ndarray]:
        """Iterate over views of each row's values."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets().tolist())
        )

    def to_lists(self, dtype: type) -> pa.ListArray:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets(), pa.int32()), self.values.astype(dtype)
        )


def release_memory() -> None:
    """Return memory freed by Arrow and libc to the operating system.

    Workers are reused across tasks, so each allocator would otherwise retain its peak allocation.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_bounded_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, about ``SLICE_BYTES`` each, to bound working memory.

    Unused memory is released after the last slice.
    """
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = [*find_run_starts(end_offsets // SLICE_BYTES).tolist(), len(texts)]
    yield from (slice(start, end) for start, end in pairwise(boundaries))
    release_memory()


def iter_bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones based on the byte size of a text column."""
    yield from (
        batch[rows] for batch in batches for rows in iter_bounded_slices(batch[column])
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, returning null for texts with no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. Each distinct string is hashed only once."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64)[
        encoded.indices.to_numpy()
    ]


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Return the hashes of each text's words, in order."""
    words = split_words(texts)
    return RaggedArray(hash_strings(words.flatten()), list_lengths(words))


def tokenize(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split texts into lowercase words and separate punctuation tokens.

    Returns a vocabulary, which may contain duplicates, and each text's tokens as indices into it.
    """
    words = split_words(texts)
    encoded = words.flatten().dictionary_encode()
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+", r" \0 "
    )
    word_tokens = split_words(spaced)
    codes = encoded.indices.to_numpy()
    sizes = list_lengths(word_tokens)
    tokens = RaggedArray(
        expand_ranges((np.cumsum(sizes) - sizes)[codes], sizes[codes]), sizes[codes]
    )
    tokens_per_text = np.diff(
        tokens.offsets()[RaggedArray(codes, list_lengths(words)).offsets()]
    )
    return word_tokens.flatten(), RaggedArray(tokens.values, tokens_per_text)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit values, with its standard constants."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Hash every window of ``size`` consecutive words. Shorter texts get one shingle and empty texts none."""
    padded = np.insert(words.values, np.repeat(words.offsets()[1:], size - 1), 0)
    num_windows = max(len(padded) - size + 1, 0)
    hashes = np.full(num_windows, size, np.uint64)
    for shift in range(size):
        hashes = splitmix64_mix(hashes + padded[shift : shift + num_windows])
    starts = words.offsets()[:-1] + (size - 1) * np.arange(len(words.counts))
    counts = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
    return RaggedArray(hashes[expand_ranges(starts, counts)], counts)


def to_sorted_sets(rows: RaggedArray) -> RaggedArray:
    """Return each row's distinct values in ascending order."""
    sorted_rows = RaggedArray(rows.values.copy(), rows.counts)
    for values in sorted_rows.each():
        values.sort()
    row_ids = rows.owners()
    is_first = np.ones(len(row_ids), bool)
    is_first[1:] = (sorted_rows.values[1:] != sorted_rows.values[:-1]) | (
        row_ids[1:] != row_ids[:-1]
    )
    return RaggedArray(
        sorted_rows.values[is_first],
        np.bincount(row_ids[is_first], minlength=len(rows.counts)),
    )

"""Chunk-level tokenisation with caching, so that each worker encodes a frequent word only once."""

import os
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import TypeVar
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from modelyard.llm.words import RaggedArray, release_memory
from modelyard.sources.folders import read_bytes

Built = TypeVar("Built")

# Pre-tokenisation pattern for byte-level BPE vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = np.dtype("<u4")
MAX_VOCABULARY_BYTES = 1 << 28
CACHE_BYTES = 32 << 20
CACHE_SCHEMA = pa.schema({"chunk": pa.binary(), "ids": pa.large_binary()})


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file from a URI, a local path, or a path relative to ``$TOKENIZER_DIR``."""
    if not urlparse(path).scheme:
        path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)
    return (
        read_bytes(spark, path, MAX_VOCABULARY_BYTES)
        if urlparse(path).scheme
        else Path(path).read_bytes()
    )


def broadcast_with_worker_cache(
    spark: SparkSession, content: bytes, build: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Broadcast ``content`` and return a getter for ``build(content)``, cached per worker across tasks."""
    broadcast = spark.sparkContext.broadcast({"content": content})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["content"])
            release_memory()
        return broadcast.value["built"]

    return get_or_build


def to_ragged_bytes(strings: pa.Array) -> RaggedArray:
    """Convert a string or binary column to a ragged array of bytes. The column must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, content = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return RaggedArray(
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        np.diff(offsets),
    )


def to_binary_array(ragged: RaggedArray) -> pa.Array:
    """Convert a ragged array to a binary column holding the raw bytes of each row."""
    offsets = ragged.offsets() * ragged.values.itemsize
    content = np.ascontiguousarray(ragged.values)
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(ragged.counts), buffers).cast(
        pa.binary()
    )


class ChunkEncoder:
    """Encodes whole texts using ``encode_chunks``, which returns the packed ids for each chunk in a list.

    A chunk ends where a space or newline follows a known non-whitespace character. No ``SPLIT_PATTERN`` match
    crosses or looks past such a boundary, so the ids are the same as when encoding the whole text.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], Iterable[bytes]]):
        self._encode_chunks = encode_chunks
        self._memo = CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        content = to_ragged_bytes(texts)
        boundaries = _chunk_offsets(content)
        dict_encoded = to_binary_array(
            RaggedArray(content.values, np.diff(boundaries))
        ).dictionary_encode()
        packed = to_ragged_bytes(
            self._packed_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        sizes = np.diff(packed.offsets()[boundaries.searchsorted(content.offsets())])
        return RaggedArray(packed.values.view(ID_TYPE), sizes // ID_TYPE.itemsize)

    def _packed_ids(self, chunks: pa.Array) -> pa.Array:
        """Return the packed ids of each chunk, encoding only the cache misses.

        The cache is columnar because a million small objects would fragment a reused worker's memory.
        """
        hits = self._memo.filter(pc.is_in(self._memo["chunk"], chunks))
        misses = chunks.filter(pc.invert(pc.is_in(chunks, hits["chunk"])))
        miss_strings = misses.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        new_entries = pa.table(
            [misses, list(self._encode_chunks(miss_strings))], CACHE_SCHEMA
        )
        self._memo = pa.concat_tables(
            [self._memo if self._memo.nbytes < CACHE_BYTES else hits, new_entries]
        )
        lookup = pa.concat_tables([hits, new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(chunks, lookup["chunk"]))


def _chunk_offsets(content: RaggedArray) -> np.ndarray:
    values = content.values
    # Visible ASCII, or the second byte of a character from U+00C0 to U+07FF, a range with no whitespace.
    is_non_space = (values > 0x20) & (values < 0x7F)
    is_non_space[1:] |= (values[:-1] >= 0xC3) & (values[:-1] <= 0xDF)
    is_boundary = np.zeros(len(values) + 1, bool)
    is_boundary[1:-1] = is_non_space[:-1] & (
        (values[1:] == ord(" ")) | (values[1:] == ord("\n"))
    )
    is_boundary[content.offsets()] = True
    return np.flatnonzero(is_boundary)

"""Byte-level BPE as a monoid: encoding joins independently encoded halves, and decoding concatenates.

A token sequence is the encoding of its bytes if and only if every adjacent pair re-encodes to itself; see
Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023). To join two encodings, a window around the
boundary is re-encoded. If its outermost tokens are unchanged, every adjacent pair comes from one of three
valid encodings, so the result is valid too. Otherwise the window doubles.

Documents are encoded map-side, without a shuffle.
"""

import base64
import heapq
import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.functions.batches import list_lengths
from modelyard.llm import chunks
from modelyard.llm.tables import select_texts
from modelyard.llm.words import RaggedArray, iter_bounded_batches
from modelyard.operators.skew import ensure_min_partitions

TokenIds = tuple[int, ...]

LEAF_BYTES = 6
LEAF_IDS = 1 << 14
CACHE_BYTES = 64 << 20
CACHE_ENTRY_BYTES = 150


@cache
def pinned_split_pattern() -> str:
    """Return the split pattern with its character classes expanded to the ranges that tiktoken uses.

    Regex engines use different Unicode versions and disagree on recently assigned characters. Each class is
    enumerated by round-tripping all characters through an encoding that matches only that class. Executors
    receive the expanded pattern and do not need tiktoken.
    """
    import tiktoken

    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}

    def expand_char_class(name: str) -> str:
        encoding = tiktoken.Encoding(
            name, pat_str=f"{name}+", mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = encoding.decode(encoding.encode_ordinary(all_chars))
        code_points = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)

    char_classes = {
        name: expand_char_class(name) for name in (r"\s", r"\p{L}", r"\p{N}")
    }
    pattern = chunks.SPLIT_PATTERN.replace(
        "".join(char_classes), "".join(char_classes.values())
    )
    for name, ranges in [*char_classes.items(), (r"\S", "^" + char_classes[r"\s"])]:
        pattern = pattern.replace(name, f"[{ranges}]")
    return pattern


class BytePairMonoid:
    """The monoid of BPE encodings for a rank table, with ``join`` as the operation and () as the identity."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must have a token for every byte")
        self._ranks = ranks
        self._tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._table = pa.array(self._tokens, pa.large_binary())
        self._sizes = np.array([len(token or b"") for token in self._tokens])
        self._split = re.compile(split_pattern).findall
        self._memo: dict[bytes, TokenIds] = {}
        self._held = 0
        self.encode_texts = chunks.ChunkEncoder(
            lambda batch: map(self._encode_chunk, batch)
        ).encode

    @classmethod
    def parse(cls, rank_file: bytes, split_pattern: str) -> "BytePairMonoid":
        """Parse a rank file in which each line holds a base64-encoded token and its rank."""
        lines = (line.split() for line in rank_file.splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, split_pattern
        )

    def encode(self, content: bytes) -> TokenIds:
        """Encode bytes by recursively encoding each half and joining the results."""
        if (cached := self._memo.get(content)) is not None:
            return cached
        if len(content) <= LEAF_BYTES:
            return self._remember(content, self.merge_greedily(content))
        middle = len(content) // 2
        ids = self.join(self.encode(content[:middle]), self.encode(content[middle:]))
        # Whole words are already cached as chunks. Cache long inputs, as a long run repeats them at each level.
        return self._remember(content, ids) if len(content) > 8 * LEAF_BYTES else ids

    def join(self, left: TokenIds, right: TokenIds) -> TokenIds:
        """Return the encoding of the concatenated bytes of ``left`` and ``right``."""
        if not left or not right:
            return left + right
        left_size = right_size = 1
        while True:
            window = left[-left_size:] + right[:right_size]
            content = b"".join([self._tokens[token] for token in window])
            reencoded = self._memo.get(content) or self._remember(
                content, self.merge_greedily(content)
            )
            if left_size < len(left) and reencoded[0] != window[0]:
                left_size *= 2
            elif right_size < len(right) and reencoded[-1] != window[-1]:
                right_size *= 2
            else:
                return left[:-left_size] + reencoded + right[right_size:]

    def merge_greedily(self, content: bytes) -> TokenIds:
        """Encode a leaf or window by repeatedly merging the lowest-rank pair, leftmost first on ties."""
        ranks, size = self._ranks, len(content)
        token_end = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        pairs = (
            (ranks.get(content[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1)
        )
        merge_heap = sorted(pair for pair in pairs if pair[0] is not None)
        while merge_heap:
            _, start, middle, end = heapq.heappop(merge_heap)
            if token_end[start] != middle or token_end[middle] != end:
                continue
            token_end[start], token_end[middle], prev_start[end] = end, 0, start
            for left, boundary, right in (
                (prev_start[start], start, end),
                (start, end, token_end[end]),
            ):
                if (
                    left >= 0
                    and right <= size
                    and (rank := ranks.get(content[left:right])) is not None
                ):
                    heapq.heappush(merge_heap, (rank, left, boundary, right))
        return tuple(
            [ranks[content[i : token_end[i]]] for i in range(size) if token_end[i]]
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes, recursively splitting long inputs in half."""
        if len(ids) > LEAF_IDS:
            return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])
        if (
            not ((ids >= 0) & (ids < len(self._sizes))).all()
            or not self._sizes[ids].all()
        ):
            raise ValueError("an id is not in the vocabulary")
        return chunks.to_ragged_bytes(self._table.take(ids)).values.tobytes()

    def decode_texts(self, ids: RaggedArray) -> pa.Array:
        """Decode each text's token ids to bytes."""
        content = np.frombuffer(self.decode(ids.values), np.uint8)
        text_offsets = RaggedArray(content, self._sizes[ids.values]).offsets()[
            ids.offsets()
        ]
        return chunks.to_binary_array(RaggedArray(content, np.diff(text_offsets)))

    def _encode_chunk(self, chunk: str) -> bytes:
        ids: list[int] = []
        for match in self._split(chunk):
            piece = match.encode()
            # A match that is in the vocabulary maps directly to its token, even if no merges would produce it.
            ids += (self._ranks[piece],) if piece in self._ranks else self.encode(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _remember(self, content: bytes, ids: TokenIds) -> TokenIds:
        if self._held > CACHE_BYTES:
            self._memo, self._held = {}, 0
        self._held += len(content) + 8 * len(ids) + CACHE_ENTRY_BYTES
        self._memo[content] = ids
        return ids


@dataclass(frozen=True)
class BytePairCodec:
    """Encodes and decodes DataFrames of documents. Special-token markers are treated as ordinary text.

    Texts are never truncated, and null or empty text yields no tokens. Rows are processed independently, so
    null and duplicate ids pass through and an empty input gives an empty result. Other columns are ignored.
    """

    monoid: Callable[[], BytePairMonoid]

    @classmethod
    def from_ranks(cls, spark: SparkSession, path: str) -> "BytePairCodec":
        """Build a codec from a rank file, whose path is resolved by ``read_vocabulary``."""
        build = partial(BytePairMonoid.parse, split_pattern=pinned_split_pattern())
        return cls(
            chunks.broadcast_with_worker_cache(
                spark, chunks.read_vocabulary(spark, path), build
            )
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenise documents, returning ``doc_id`` and the array column ``ids``."""
        return self._map_texts(
            docs, "ids array<int>", lambda ids: {"ids": ids.to_lists(np.int32)}
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode, returning ``doc_id``, ``packed_ids`` (32-bit little-endian) and ``decoded``."""

        def pack_and_decode(ids: RaggedArray) -> dict[str, pa.Array]:
            return {
                "packed_ids": chunks.to_binary_array(ids),
                "decoded": self.monoid().decode_texts(ids),
            }

        return self._map_texts(
            docs, "packed_ids binary, decoded binary", pack_and_decode
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the bytes ``decoded`` from ``ids`` (empty for null). Unknown ids raise."""

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = RaggedArray(
                    batch["ids"].flatten().fill_null(-1).to_numpy(),
                    list_lengths(batch["ids"]),
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "decoded": self.monoid().decode_texts(ids),
                    }
                )

        ids_df = encoded_df.select(col("doc_id").cast("long"), "ids")
        return ids_df.mapInArrow(decode, "doc_id long, decoded binary")

    def _map_texts(
        self,
        docs: DataFrame,
        schema: str,
        build_columns: Callable[[RaggedArray], dict[str, pa.Array]],
    ) -> DataFrame:
        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in iter_bounded_batches(batches):
                ids = self.monoid().encode_texts(batch["text"])
                yield pa.record_batch({"doc_id": batch["doc_id"], **build_columns(ids)})

        return ensure_min_partitions(select_texts(docs)).mapInArrow(
            encode, f"doc_id long, {schema}"
        )

"""Pack tokenised documents into as few training sequences as possible, splitting only oversized documents.

Spark splits the documents into pieces and builds a histogram of their lengths. ``packing_plan`` turns that
histogram into patterns, and each piece is assigned a slot by its rank among pieces of the same length. The
planner sees only the histogram, and packing is global rather than per partition.
"""

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    flatten,
    sort_array,
    struct,
    when,
)
from tokenizers import Tokenizer

from modelyard.functions.batches import expand_ranges
from modelyard.functions.numeric import integer_divide
from modelyard.llm.chunks import (
    ID_TYPE,
    ChunkEncoder,
    to_binary_array,
    broadcast_with_worker_cache,
    read_vocabulary,
)
from modelyard.llm.packing_plan import Pattern, plan_sequences
from modelyard.llm.settings import small_arrow_batches
from modelyard.llm.tables import select_texts
from modelyard.llm.words import RaggedArray, iter_bounded_batches
from modelyard.operators.ordering import with_position
from modelyard.operators.skew import BROADCAST_ROWS, ensure_min_partitions
from modelyard.sources.folders import scratch_table

CHUNKS_PER_CALL = 2000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 2,
    keep_ids: bool = False,
) -> DataFrame:
    """Split documents with ``cut_documents``, then assign ``sequence_id`` and ``offset`` with ``pack_pieces``."""
    with small_arrow_batches(docs.sparkSession):
        pieces = scratch_table(
            cut_documents(docs, tokenizer_path, capacity, end_id, keep_ids)
        )
    return pack_pieces(pieces, capacity)


def cut_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, keep_ids: bool
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split into ``capacity``-sized pieces; the first may be shorter.

    ``tokenizer_path`` is a byte-level BPE file from the tokenizers library. Special tokens in a text are
    treated as plain text. Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length``, ``ids_crc32`` (over little-endian 32-bit ids), and ``ids`` if ``keep_ids`` is set.

    A null or empty text yields one piece containing only the end id, and a very long text yields many. Every
    row is treated as a document, even with a null or duplicate id. Other columns are ignored, and empty
    input yields no pieces.
    """
    definition = read_vocabulary(docs.sparkSession, tokenizer_path)
    _require_plain_byte_level(json.loads(definition))
    get_encoder = broadcast_with_worker_cache(
        docs.sparkSession, definition, _build_chunk_encoder
    )

    def tokenise_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            ids = get_encoder().encode(batch["text"])
            piece_counts = ids.counts // capacity + 1
            doc_indices = RaggedArray(piece_counts, piece_counts).owners()
            piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = ids.counts[doc_indices] % capacity + 1 + piece_indices * capacity
            pieces = RaggedArray(
                np.insert(ids.values, ids.offsets()[1:], end_id),
                np.minimum(ends, capacity),
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - pieces.counts,
                "length": pieces.counts,
                "ids_crc32": np.fromiter(map(zlib.crc32, pieces.each()), np.int64),
            }
            yield pa.record_batch(
                columns | ({"ids": pieces.to_lists(np.int32)} if keep_ids else {})
            )

    schema = f"{PIECE_SCHEMA}, ids array<int>" if keep_ids else PIECE_SCHEMA
    return ensure_min_partitions(select_texts(docs)).mapInArrow(
        tokenise_and_split, schema
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to materialised pieces whose ``length`` is from 1 to ``capacity``.

    Sequences are filled contiguously from offset 0. Pieces of equal length are assigned slots in order of
    ``doc_id`` and ``piece``. Existing ``sequence_id`` and ``offset`` columns are replaced; all others are kept.
    """
    demand = np.zeros(capacity + 1, np.int64)
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    for size, count in pieces.groupBy(length).count().collect():
        demand[size] = count
    if demand[0]:
        raise ValueError(f"{demand[0]} pieces have no length between 1 and {capacity}")
    slot_table = _build_slot_table(plan_sequences(demand))
    slots = pieces.sparkSession.createDataFrame(slot_table)

    rank, length = col("position"), col("length")
    join_condition = (
        (length == col("slot_length"))
        & (rank >= col("first_rank"))
        & (rank < col("end_rank"))
    )
    rank_in_slot = rank - col("first_rank")
    order_cols = ["doc_id", "piece", "ids_crc32"]
    unassigned = pieces.drop("sequence_id", "offset")
    ranked = with_position(
        unassigned.select("length", *order_cols, struct("*").alias("row")),
        order_cols,
        ["length"],
    )
    return ranked.join(
        broadcast(slots) if len(slot_table) <= BROADCAST_ROWS else slots, join_condition
    ).select(
        "row.*",
        (col("first_sequence") + integer_divide(rank_in_slot, col("copies"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + rank_in_slot % col("copies") * length).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces packed with ``keep_ids`` into one row of ``ids`` and ``offsets`` per ``sequence_id``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    ids = flatten(sorted_pieces["ids"]).alias("ids")
    offsets = sorted_pieces["offset"].alias("offsets")
    return packed.groupBy("sequence_id").agg(ids, offsets)


def _build_slot_table(plan: list[tuple[Pattern, int]]) -> pa.Table:
    """Map each length in each pattern to a range of piece ranks and their first sequence id and offset."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, count in plan:
        offset = 0
        for length, copies in pattern:
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * copies,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * copies
            offset += length * copies
        sequence_id += count
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(SLOT_COLUMNS)).T),
        names=SLOT_COLUMNS,
    )


def _require_plain_byte_level(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    modifies_text = definition["normalizer"] or pre_tokenizer.get("add_prefix_space")
    if (
        not uses_byte_level_regex
        or modifies_text
        or not all(token["special"] for token in definition["added_tokens"])
    ):
        raise ValueError(
            "the tokenizer must be byte-level, and split texts by its pattern alone"
        )


def _build_chunk_encoder(definition: bytes) -> ChunkEncoder:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # A byte-level token has one character per byte, so its string length equals its byte length.
    token_lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id))
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )

    def encode_chunks(chunks: list[str]) -> Iterator[bytes]:
        """Encode chunks, concatenating them to reduce per-call overhead where no token can span the boundary."""
        for batch in batched(chunks, CHUNKS_PER_CALL):
            boundaries = enumerate(pairwise(batch), start=1)
            split_points = [
                i
                for i, (left, right) in boundaries
                if left[-1].isspace() or right[0] not in " \n"
            ]
            texts = [
                "".join(batch[start:end])
                for start, end in pairwise([0, *split_points, len(batch)])
            ]
            encodings = [
                tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
                for text in texts
            ]
            ids = np.concatenate([encoding.ids for encoding in encodings]).astype(
                ID_TYPE
            )
            ends = (
                token_lengths[ids]
                .cumsum()
                .searchsorted(np.cumsum([len(chunk.encode()) for chunk in batch]))
                + 1
            )
            yield from to_binary_array(
                RaggedArray(ids, np.diff(ends, prepend=0))
            ).to_numpy(zero_copy_only=False)

    return ChunkEncoder(encode_chunks)

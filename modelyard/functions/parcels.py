"""Packing the rows that go to one block into compressed *parcels*, inside tasks.

A shuffle stores row after row, which leaves arrays of ids and ratings at about half their size. Column after
column, and with the equally significant bytes of all numbers side by side, they shrink far more.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from modelyard.functions.batches import find_run_starts

PACKED_BLOCK_SCHEMA = "block int, size long, parcel binary"
# A task packs this much at a time. The more rows share a parcel, the better it compresses.
BYTES_PER_PACKING = 64 << 20
CODEC = "zstd"
# Arrow pads everything that it writes to words of this many bytes.
WORD_BYTES = 8


def pack_blocks(rows: pa.Table, blocks: np.ndarray) -> pa.Table:
    """One parcel for each block, given the block of each row."""
    order = np.argsort(blocks, kind="stable")
    rows = rows.take(order).combine_chunks()
    starts = find_run_starts(blocks[order])
    sizes, parcels = [], []
    for start, end in pairwise([*starts, len(rows)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as stream:
            stream.write_table(rows[start:end])
        words = np.frombuffer(sink.getvalue(), np.uint8).reshape(-1, WORD_BYTES)
        sizes.append(words.size)
        parcels.append(pa.compress(words.T.ravel(), CODEC, asbytes=True))
    return pa.table(
        {
            "block": pa.array(blocks[order[starts]], pa.int32()),
            "size": pa.array(sizes, pa.int64()),
            "parcel": pa.array(parcels, pa.binary()),
        }
    )


def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parcels of a partition whose rows name their ``block``, a bounded number of bytes at a time."""
    for first in (batches := iter(batches)):
        held, size = [first], first.nbytes
        while size < BYTES_PER_PACKING and (batch := next(batches, None)) is not None:
            held.append(batch)
            size += batch.nbytes
        rows = pa.Table.from_batches(held)
        yield from pack_blocks(
            rows.drop_columns("block"), rows["block"].to_numpy()
        ).to_batches()


def unpack_blocks(parcels: pa.Table) -> pa.Table:
    """The rows of one or more parcels."""
    parts = []
    for size, parcel in zip(parcels["size"].to_pylist(), parcels["parcel"]):
        planes = np.frombuffer(
            pa.decompress(parcel.as_buffer(), size, CODEC), np.uint8
        ).reshape(WORD_BYTES, -1)
        parts.append(
            pa.ipc.open_stream(pa.py_buffer(np.stack(planes, axis=1))).read_all()
        )
    return pa.concat_tables(parts).combine_chunks()

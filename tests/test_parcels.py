"""Round-trip tests for packing Arrow rows by block and unpacking them."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from modelyard.functions import parcels


@pytest.mark.parametrize(("bytes_per_packing", "packings"), [(1, 10), (1 << 20, 1)])
def test_round_trip_preserves_rows_per_block(monkeypatch, bytes_per_packing, packings):
    monkeypatch.setattr(parcels, "BYTES_PER_PACKING", bytes_per_packing)
    table = pa.table(
        {
            "block": [7, 0, 3, 0] * 25,
            "id": [-(2**63), 2**63 - 1, None, 0, 5] * 20,
            "names": [["a", "ü"], [], None, [None], ["bcd"] * 9] * 20,
            "cells": [
                [{"slot": i, "value": 1 / (i + 3)}] * (i % 3) for i in range(100)
            ],
        }
    )
    packed = pa.Table.from_batches(parcels.pack_batches(table.to_batches(10)))
    assert packed["block"].to_pylist() == [0, 3, 7] * packings
    for block in (0, 3, 7):
        in_block = pc.field("block") == block
        assert parcels.unpack_blocks(packed.filter(in_block)).equals(
            table.filter(in_block).drop_columns("block")
        )


def test_empty_partition_yields_no_batches():
    assert list(parcels.pack_batches([])) == []

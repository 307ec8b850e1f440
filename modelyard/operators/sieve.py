"""Bloom filter join of a large table to a large set of keys, which avoids shuffling most unmatched rows.

The join keys are inserted into a split-block Bloom filter (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007): each key hashes to a block and sets one bit in each of its words. The
filter is a DataFrame with one row per block, built by a single aggregation and probed by a broadcast join.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_get,
    broadcast,
    coalesce,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from modelyard.operators import skew
from modelyard.sources.folders import materialise

WORDS_PER_BLOCK = 8
# The false positive rate is about 1% at KEYS_PER_BLOCK and about 50% at MAX_KEYS_PER_BLOCK.
KEYS_PER_BLOCK = 48
MAX_KEYS_PER_BLOCK = 160
# Caps the broadcast size at about 100 MB.
MAX_BLOCKS = 1_000_000

JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``size`` blocks, of which only the non-empty ones are materialised in ``blocks``."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[Column], count: int) -> Self:
        """Build a Bloom filter from the keys of ``df``, sized for ``count`` rows."""
        size = min(max(math.ceil(count / KEYS_PER_BLOCK), 1), MAX_BLOCKS)
        block, bit_positions = _hash_to_block_bits(key, size)
        hashed = df.select(block.alias("block"), array(*bit_positions).alias("places"))
        word_exprs = [
            f"bit_or(shiftleft(1L, places[{word}]))" for word in range(WORDS_PER_BLOCK)
        ]
        blocks = hashed.groupBy("block").agg(
            array(*map(expr, word_exprs)).alias("words")
        )
        return cls(materialise(blocks), size)

    def split(
        self, rows: DataFrame, key: Sequence[Column]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those whose key may be in the filter and those whose key is definitely not."""
        block, bit_positions = _hash_to_block_bits(key, self.size)
        bit_checks = [
            bit_get(self.blocks["words"][word], bit) == 1
            for word, bit in enumerate(bit_positions)
        ]
        might_contain = coalesce(reduce(and_, bit_checks), lit(False))
        joined = rows.join(
            broadcast(self.blocks), block == self.blocks["block"], "left"
        )
        return joined.filter(might_contain).select(rows["*"]), joined.filter(
            ~might_contain
        ).select(rows["*"])


def _hash_to_block_bits(
    key: Sequence[Column], size: int
) -> tuple[Column, list[Column]]:
    """Return a key's block index and its bit position in each word, using six bits of a second hash per word."""
    key_hash = xxhash64(*key)
    bit_positions = [
        shiftright(xxhash64(key_hash), 6 * word).bitwiseAND(63)
        for word in range(WORDS_PER_BLOCK)
    ]
    return pmod(key_hash, lit(size)), [bit.cast("int") for bit in bit_positions]


def bloom_filter_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    narrow: bool = True,
) -> DataFrame:
    """Equi-join two tables, returning the columns of ``rows`` in order, then the non-key ``lookup`` columns.

    ``lookup`` should be materialised. It is broadcast if it is ``narrow`` and has few rows. Otherwise only
    rows that pass a Bloom filter on its keys are shuffled; 'left' and 'left_anti' joins scan ``rows`` again
    for the rest. If there are enough keys to saturate the largest filter, all rows are shuffled.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"the type of join is one of {JOIN_TYPES}, not {how!r}")
    count = lookup.count()
    if narrow and count <= skew.BROADCAST_ROWS:
        return _equi_join(rows, broadcast(lookup), on, how)
    if count > MAX_BLOCKS * MAX_KEYS_PER_BLOCK:
        return _equi_join(rows, lookup, on, how)
    # Cast the join keys to a common type, because equal numbers of different types hash differently.
    key_schema = rows.select(*on).union(lookup.select(*on)).schema

    def cast_keys(df: DataFrame) -> list[Column]:
        return [df[field.name].cast(field.dataType) for field in key_schema]

    candidates, unmatched = BloomFilter.of(lookup, cast_keys(lookup), count).split(
        rows, cast_keys(rows)
    )
    joined = _equi_join(candidates, lookup, on, how)
    if how in ("inner", "left_semi"):
        return joined
    null_cols = [lit(None)] * (len(joined.columns) - len(rows.columns))
    return joined.union(unmatched.select("*", *null_cols))


def _equi_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    # toDF assigns new attribute IDs, avoiding self-join ambiguity when both sides share a source table.
    right = lookup.toDF(*lookup.columns)
    joined = rows.join(right, [rows[name] == right[name] for name in on], how)
    return (
        joined.drop(*[right[name] for name in on])
        if how in ("inner", "left")
        else joined
    )

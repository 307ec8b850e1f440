"""Test Bloom filter joins against regular joins, and how many rows the filter prunes before the shuffle."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, count_if

from modelyard.operators import sieve, skew
from modelyard.operators.sieve import JOIN_TYPES, BloomFilter, bloom_filter_join

ROWS = [
    ("a", 1, 0),
    ("a", 1, 0),
    ("b", 2, None),
    (None, 3, 5),
    ("c", None, 6),
    ("d", 2**40, 7),
]
LOOKUP_ROWS = [(1, "x"), (1, "y"), (3, None), (None, "z"), (9, "w")]


def reference_join(how: str) -> Counter:
    joined = Counter()
    for row in ROWS:
        matches = [
            value for key, value in LOOKUP_ROWS if key is not None and key == row[1]
        ]
        if how in ("inner", "left"):
            joined.update(
                (*row, value) for value in matches or [None] * (how == "left")
            )
        elif bool(matches) == (how == "left_semi"):
            joined[row] += 1
    return joined


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize(("broadcast_rows", "max_blocks"), [(10, 10), (0, 10), (0, 0)])
def test_all_join_strategies_match_regular_join(
    spark, monkeypatch, how, broadcast_rows, max_blocks
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(sieve, "MAX_BLOCKS", max_blocks)
    df = spark.createDataFrame(ROWS, "words string, id long, `block.no` int")
    joined_df = bloom_filter_join(
        df, spark.createDataFrame(LOOKUP_ROWS, "id int, block string"), ["id"], how
    )
    assert joined_df.columns == df.columns + ["block"] * (how in ("inner", "left"))
    assert Counter(map(tuple, joined_df.collect())) == reference_join(how)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    is_key = col("id") % 10 == 0
    candidates_df, rejected_df = BloomFilter.of(
        df.filter(is_key), [col("id")], 20_000
    ).split(df, [df["id"]])
    true_positives, false_positives = candidates_df.agg(
        count_if(is_key), count_if(~is_key)
    ).first()
    assert true_positives == 20_000 and false_positives < 0.015 * 180_000
    assert rejected_df.count() == 180_000 - false_positives


def test_handles_empty_inputs_and_rejects_unsupported_join_type(spark):
    df, empty_df = spark.range(3), spark.range(0)
    assert (
        bloom_filter_join(df, empty_df, ["id"], "left_anti", narrow=False).count() == 3
    )
    assert bloom_filter_join(empty_df, df, ["id"], "left", narrow=False).count() == 0
    with pytest.raises(ValueError, match="type of join"):
        bloom_filter_join(df, df, ["id"], "outer")

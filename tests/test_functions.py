"""Test column expressions against known inputs and expected outputs."""

import itertools
import math
from collections import Counter
from fractions import Fraction

from pyspark.sql.functions import col, lit
from pytest import approx

from modelyard.functions import arrays, draws, numeric, text


def evaluate_columns(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_division_rounds_half_to_even(spark):
    pairs = list(itertools.product(range(-12, 13), range(1, 7)))
    result_df = spark.createDataFrame(pairs, "a long, b long").withColumn(
        "q", numeric.divide_half_even(col("a"), col("b"))
    )
    assert all(q == round(Fraction(a, b)) for a, b, q in result_df.collect())


def test_non_finite_values_become_null(spark):
    values = [1.5, 0.0, math.nan, math.inf, -math.inf]
    assert evaluate_columns(
        spark, *[numeric.finite(lit(value)) for value in values]
    ) == (1.5, 0.0, None, None, None)


def test_logistic_loss_is_numerically_stable(spark):
    losses = evaluate_columns(
        spark,
        *[numeric.logistic_loss(lit(logit), 0.95) for logit in (2.0, 1e30, -1e30)]
    )
    assert losses == approx((0.226928, 5e28, 9.5e29), rel=1e-6)


def test_array_helpers(spark):
    assert evaluate_columns(
        spark,
        arrays.pad_sequence(lit([4, 5]), 3),
        arrays.pad_sequence(lit([4, 5]), 1),
        arrays.one_hot(lit(2), 3),
        arrays.first_argmax(lit([None, 1.0, 3.0, 3.0])),
        arrays.l2_normalize(lit([3.0, -4.0])),
        arrays.standardise(lit([0.1] * 3)),
    ) == ([4, 5, 0], [4], [0, 0, 1], 2, [0.6, -0.8], [0.0] * 3)


def test_tokenisers_differ_on_punctuation(spark):
    text_col = lit(" Add_Cart  editor's\tÉTÉ!")
    token_cols = (
        text.event_tokens(text_col),
        text.word_tokens(text_col),
        text.word_tokens(lit(None)),
    )
    assert evaluate_columns(spark, *token_cols) == (
        ["add", "cart", "editor's", "été"],
        ["addcart", "editors", "été"],
        [],
    )


def test_look_ahead_mask_covers_future_and_padding_positions(spark):
    assert evaluate_columns(spark, text.look_ahead_mask(lit(2), 3)) == (
        [[0, 1, 1], [0, 0, 1], [0, 0, 1]],
    )


def test_sample_distinct_ints_is_uniform_over_permutations(spark):
    samples = (
        spark.range(6000)
        .select(draws.sample_distinct_ints(4, lit(3), 1, "test", "id"))
        .collect()
    )
    counts = Counter(tuple(row[0]) for row in samples)
    assert set(counts) == set(itertools.permutations(range(4), 3))
    assert all(180 < count < 320 for count in counts.values())


def test_sample_distinct_ints_is_capped_at_population_size(spark):
    capped_sample, empty_sample = evaluate_columns(
        spark,
        *[
            draws.sample_distinct_ints(bound, lit(3), 1, "test", "id")
            for bound in (2, 0)
        ]
    )
    assert (sorted(capped_sample), empty_sample) == ([0, 1], [])

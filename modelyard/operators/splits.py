"""Shuffling, batching and exact-size holdout splits, all deterministic given a seed and the row keys."""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    explode,
    get,
    lit,
    sequence,
    shiftright,
    when,
)

from modelyard.functions.draws import random_key
from modelyard.functions.numeric import integer_divide
from modelyard.operators.ordering import (
    SortOrder,
    null_safe_key,
    with_position,
    with_running_totals,
)
from modelyard.operators.skew import broadcast_if_small

# Together these bound the histograms collected to the driver: 4,096 buckets for each of 100 classes.
BITS_PER_PASS = 12
MAX_COLLECTED_CLASSES = 100


def random_order(key: Sequence[str], seed: int) -> SortOrder:
    """Return a sort order that gives a seeded random permutation of the keys."""
    return [random_key(seed, "order", *key), *key]


def shuffle(df: DataFrame, key: Sequence[str], seed: int = 0) -> DataFrame:
    """Add ``shuffle_position``, a random permutation of 0 to n - 1."""
    ranked = with_position(df, random_order(key, seed))
    return ranked.select(*df.columns, col("position").alias("shuffle_position"))


def with_batch_no(df: DataFrame, order: SortOrder, batch_size: int) -> DataFrame:
    """Add a zero-based ``batch_no``. Only the last batch may have fewer than ``batch_size`` rows."""
    ranked = with_position(df, order)
    return ranked.select(
        *df.columns, integer_divide(col("position"), batch_size).alias("batch_no")
    )


def shuffle_batches_per_epoch(
    batches: DataFrame, epochs: int, seed: int = 0
) -> DataFrame:
    """Replicate the row of each ``batch_no`` for every ``epoch_no``, with a random ``visit_order`` per epoch."""
    epoch_batches = batches.withColumn(
        "epoch_no", explode(sequence(lit(1), lit(epochs), lit(1)))
    )
    ranked = with_position(
        epoch_batches, random_order(["epoch_no", "batch_no"], seed), by=["epoch_no"]
    )
    return ranked.select(
        "epoch_no", *batches.columns, col("position").alias("visit_order")
    )


def mark_holdout(
    df: DataFrame, key: Sequence[str], fraction: float, seed: int = 0
) -> DataFrame:
    """Add a ``hidden`` flag that is true for exactly ``fraction`` of the rows (rounded down), chosen at random.

    Scans the key columns several times but does not shuffle the rows.
    """
    quota = math.floor(_to_fraction(fraction) * df.count())
    return df.withColumn(
        "hidden",
        _build_sample_filter(df, random_key(seed, "order", *key), lit(0), [quota]),
    )


def bounded_sample(
    df: DataFrame, key: Sequence[str], max_rows: int, seed: int = 0
) -> DataFrame:
    """Randomly sample ``max_rows`` rows without a shuffle, or return all rows if within that limit.

    Rows with the same key are kept or dropped together, so the sample may be smaller than ``max_rows``.
    """
    total = df.count()
    if total <= max_rows:
        return df
    row_hash = random_key(seed, "sample", *key)
    oversample_cutoff = (
        int(min(Fraction(2 * max_rows + 100, total), 1) * (2**64 - 1)) - 2**63
    )
    lowest_hashes = (
        df.filter(row_hash <= oversample_cutoff)
        .select(row_hash.alias("draw"))
        .orderBy("draw")
        .limit(max_rows + 1)
    )
    return df.filter(row_hash < lit(lowest_hashes.agg(F.max("draw")).first()[0]))


def stratified_split(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    test_fraction: float | Fraction,
    seed: int = 0,
) -> DataFrame:
    """Add ``side``: 'test' for exactly ``test_fraction`` of the rows (rounded up) and 'train' for the rest.

    Test rows are allocated to classes proportionally by the largest remainder method, with ties going to
    the smaller label. With up to ``MAX_COLLECTED_CLASSES`` classes, keys and labels are scanned several
    times but the rows are not shuffled; with more classes, the rows are sorted.
    """
    fraction = _to_fraction(test_fraction)
    class_counts = df.groupBy(label).agg(F.count("*").alias("size"))
    sizes = dict(class_counts.orderBy(label).take(MAX_COLLECTED_CLASSES + 1))
    if len(sizes) > MAX_COLLECTED_CLASSES:
        quotas_df = broadcast_if_small(
            _compute_test_quotas(class_counts, label, fraction)
        )
        ranked = with_position(df, random_order(key, seed), by=[label])
        split_df = ranked.withColumn("class", null_safe_key([label])).join(
            quotas_df, "class"
        )
        is_test = col("position") < col("quota")
    else:
        matches = array(*[col(label).eqNullSafe(value) for value in sizes], lit(True))
        class_no = array_position(matches, True).cast("int") - 1
        quotas = _allocate_quotas(
            math.ceil(fraction * sum(sizes.values())), list(sizes.values())
        )
        split_df = df
        is_test = _build_sample_filter(
            df, random_key(seed, "order", *key), class_no, quotas
        )
    return split_df.select(
        *df.columns, when(is_test, "test").otherwise("train").alias("side")
    )


def stratified_sample(
    df: DataFrame, key: Sequence[str], label: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample ``max_rows`` rows stratified by ``label``, or return all rows if within that limit."""
    total = df.count()
    if total <= max_rows:
        return df
    split_df = stratified_split(df, key, label, Fraction(max_rows, total), seed)
    return split_df.filter(col("side") == "test").drop("side")


def _allocate_quotas(sample_size: int, sizes: list[int]) -> list[int]:
    allocations = [divmod(sample_size * size, sum(sizes)) for size in sizes]
    by_remainder = sorted(range(len(sizes)), key=lambda index: -allocations[index][1])
    rounded_up = by_remainder[: sample_size - sum(base for base, _ in allocations)]
    return [base + (index in rounded_up) for index, (base, _) in enumerate(allocations)]


def _build_sample_filter(
    df: DataFrame, row_hash: Column, class_no: Column, quotas: list[int]
) -> Column:
    """Build a predicate that selects the ``quotas[n]`` rows of class ``n`` with the lowest 64-bit hashes.

    Each class's cutoff is found by radix selection: a histogram of the leading hash bits identifies the
    bucket containing the cutoff, and the next pass refines only that bucket. A trillion rows take four passes.
    """

    def lookup_by_class(values: list[int]) -> Column:
        return get(lit(values).cast("array<long>"), class_no)

    cutoffs = [-(2**63)] * len(quotas)
    remaining = list(quotas)
    shift = 64
    candidates = df
    while any(remaining):
        if shift == 0:
            raise ValueError(
                "two rows drew the same number, so the key does not identify a row"
            )
        shift = max(shift - BITS_PER_PASS, 0)
        prefix = shiftright(row_hash, shift)
        histograms = (
            candidates.groupBy(class_no.alias("class_no"), prefix.alias("prefix"))
            .count()
            .toArrow()
        )
        for index in np.flatnonzero(remaining):
            histogram = histograms.filter(pc.field("class_no") == index).sort_by(
                "prefix"
            )
            cutoffs[index], remaining[index] = _narrow_cutoff(
                histogram, remaining[index], shift
            )
        candidates = df.filter(prefix == shiftright(lookup_by_class(cutoffs), shift))
    return (lookup_by_class(quotas) > 0) & (row_hash <= lookup_by_class(cutoffs))


def _narrow_cutoff(histogram: pa.Table, quota: int, shift: int) -> tuple[int, int]:
    """Return the upper bound of the cutoff's bucket and the number of rows needed from it (0 means all)."""
    counts = histogram["count"].to_numpy()
    bucket = int(np.searchsorted(counts.cumsum(), quota))
    upper_bound = ((histogram["prefix"][bucket].as_py() + 1) << shift) - 1
    return upper_bound, int((quota - counts[:bucket].sum()) % counts[bucket])


def _to_fraction(value: float | Fraction) -> Fraction:
    if not 0 <= value <= 1:
        raise ValueError(f"a share lies between 0 and 1, not at {value}")
    return (
        value
        if isinstance(value, Fraction)
        else Fraction(value).limit_denominator(10**9)
    )


def _widen_count(count: Column) -> Column:
    """Cast a count to decimal so that the product of two counts cannot overflow."""
    return count.cast("decimal(18, 0)")


def _compute_test_quotas(
    class_counts: DataFrame, label: str, fraction: Fraction
) -> DataFrame:
    total_rows = _widen_count(col("total_rows"))
    test_rows = _widen_count(
        integer_divide(
            total_rows * fraction.numerator + fraction.denominator - 1,
            fraction.denominator,
        )
    )
    quota_numerator = test_rows * _widen_count(col("size"))
    allocations = with_running_totals(
        class_counts, [label], {"rows": col("size")}
    ).select(
        label,
        test_rows.alias("tests"),
        integer_divide(quota_numerator, total_rows).alias("sure"),
        (quota_numerator % total_rows).alias("remainder"),
    )
    by_remainder = with_running_totals(
        allocations, [desc("remainder"), label], {"place": lit(1), "sure": col("sure")}
    )
    round_up = col("running_place") <= col("tests") - col("total_sure")
    return by_remainder.select(
        null_safe_key([label]).alias("class"),
        (col("sure") + round_up.cast("long")).alias("quota"),
    )

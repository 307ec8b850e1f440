"""Deterministic, seeded random sampling.

Each value is a hash of the seed, a salt naming its purpose, and the row's key. Unlike ``rand`` it does not
depend on partitioning, so task retries and reruns produce the same values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    least,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)


def random_key(seed: int, salt: str, *key: Column | str) -> Column:
    """Return a uniform 64-bit integer. Different salts give independent values."""
    return xxhash64(lit(seed), lit(salt), *key)


def random_int(bound: Column | int, seed: int, salt: str, *key: Column | str) -> Column:
    """Return a uniform integer from 0 to ``bound - 1``."""
    return pmod(random_key(seed, salt, *key), lit(bound))


def sample_distinct_ints(
    bound: int, count: Column, seed: int, salt: str, *key: Column | str
) -> Column:
    """Sample ``min(count, bound)`` integers below ``bound`` without replacement, in random order."""

    def append_sample(sampled: Column, _: Column) -> Column:
        unused_index = random_int(
            bound - size(sampled), seed, salt, size(sampled), *key
        )
        next_value = aggregate(
            sort_array(sampled),
            unused_index,
            lambda acc, x: acc + (x <= acc).cast("long"),
        )
        return array_append(sampled, next_value)

    iterations = array_repeat(lit(0), least(count, lit(bound)).cast("int"))
    return aggregate(iterations, array().cast("array<long>"), append_sample)

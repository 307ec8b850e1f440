"""DataFrame union helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

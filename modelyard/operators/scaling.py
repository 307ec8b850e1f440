"""Reversible min-max scaling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from modelyard.functions.numeric import finite

Range = tuple[float, float]
UNIT_RANGE = (0.0, 1.0)


def rescale(
    value: Column, minimum: Column, maximum: Column, target: Range = UNIT_RANGE
) -> Column:
    """Map ``minimum..maximum`` linearly onto ``target``. A constant column maps to its lower bound."""
    fraction = (value - minimum) / when(maximum > minimum, maximum - minimum).otherwise(
        1.0
    )
    return target[0] + fraction * (target[1] - target[0])


def inverse_rescale(
    scaled: Column, minimum: Column, maximum: Column, target: Range = UNIT_RANGE
) -> Column:
    """Invert ``rescale``."""
    return minimum + (scaled - target[0]) / (target[1] - target[0]) * (
        maximum - minimum
    )


def compute_column_bounds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column: ``column_name`` and the ``minimum`` and ``maximum`` of its finite values."""
    bounds = [
        struct(
            lit(name).alias("column_name"),
            F.min(finite(name)).cast("double").alias("minimum"),
            F.max(finite(name)).cast("double").alias("maximum"),
        )
        for name in columns
    ]
    return df.agg(array(*bounds).alias("bounds")).select(inline("bounds"))


def scale_columns(
    df: DataFrame, bounds: DataFrame, target: Range = UNIT_RANGE
) -> DataFrame:
    """Scale every column named in ``bounds``. Non-finite values become null."""
    return df.withColumns(
        {
            name: rescale(finite(name), low, high, target)
            for name, low, high in _collect_bound_literals(bounds)
        }
    )


def inverse_scale_columns(
    df: DataFrame, bounds: DataFrame, target: Range = UNIT_RANGE
) -> DataFrame:
    """Invert ``scale_columns``."""
    return df.withColumns(
        {
            name: inverse_rescale(col(name), low, high, target)
            for name, low, high in _collect_bound_literals(bounds)
        }
    )


def _collect_bound_literals(bounds: DataFrame) -> list[tuple[str, Column, Column]]:
    return [
        (
            row.column_name,
            lit(row.minimum).cast("double"),
            lit(row.maximum).cast("double"),
        )
        for row in bounds.collect()
    ]

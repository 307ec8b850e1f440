"""Missing values, exact rounding and score comparison."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    exp,
    greatest,
    lit,
    log1p,
    pmod,
    rint,
    when,
)

# Compare scores at nine decimal places so that floating-point summation order does not affect ranking.
SCORE_RESOLUTION = 1e9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < math.inf


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def finite_columns(names: Iterable[str]) -> list[Column]:
    """Apply ``finite`` to each column, preserving its name."""
    return [finite(name).alias(name) for name in names]


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum columns from left to right."""
    return reduce(add, columns)


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Divide integers, truncating towards zero, without converting to floating point."""
    return call_function("div", numerator, lit(denominator))


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Round an exact quotient to the nearest integer, ties to even. The denominator must be positive."""
    remainder = pmod(numerator, denominator)
    quotient = integer_divide(numerator - remainder, denominator)
    return quotient + (2 * remainder + pmod(quotient, 2) > denominator).cast("long")


def basis_points(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts in whole basis points (hundredths of a percent)."""
    return divide_half_even(numerator.cast("long") * 10_000, denominator)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded exactly to two decimal places."""
    return basis_points(numerator, denominator) / 100


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the denominator is 0 or null."""
    return when(denominator != 0, numerator / denominator).otherwise(0.0)


def score_sort_key(score: Column | str) -> Column:
    """Return a sort key that treats scores equal to nine decimal places as ties."""
    return rint(as_column(score) * SCORE_RESOLUTION)


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability."""
    return 1 / (1 + exp(-logit))


def logistic_loss(logit: Column, target: float) -> Column:
    """Compute binary cross-entropy from a logit, in a form that is numerically stable for large logits."""
    return greatest(logit, lit(0.0)) - logit * target + log1p(exp(-F.abs(logit)))

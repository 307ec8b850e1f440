"""SQL fragments shared by the DuckDB reference queries that define each job's expected output."""

from collections.abc import Iterable


def finite_or_null(expr: str) -> str:
    """Return SQL that evaluates to ``expr``, or null if it is NaN or infinite."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def each(template: str, names: Iterable) -> str:
    """Substitute each name for ``{0}`` in the template and join the results with commas."""
    return ", ".join(template.format(name) for name in names)


def divide_half_even(numerator: str, denominator: str) -> str:
    """Return SQL that divides two integers exactly and rounds to an integer using half-even rounding."""
    dividend = f"abs({numerator})::HUGEINT"
    divisor = f"({denominator})::HUGEINT"
    half_up = f"((2 * {dividend} + {divisor}) // (2 * {divisor}))"
    return f"(sign({numerator}) * ({half_up} - (2 * ({dividend} % {divisor}) = {divisor} AND {half_up} % 2 = 1)::INT))"

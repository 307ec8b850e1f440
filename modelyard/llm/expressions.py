"""Column expressions for processing whole texts without leaving the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside an array lambda for every element, which would make a pass over
    a text's words quadratic. Only lambda arguments are not recomputed, so the value is bound to one.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def integer_array_sum(values: Column) -> Column:
    """Return the sum of an integer array."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending one sum at a time would copy the array for every element. A Hillis-Steele scan, which doubles
    the stride on each pass, needs only a logarithmic number of passes.
    """

    def scan_step(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def scan(elements: Column) -> Column:
        steps = sequence(lit(0), length(F.bin(size(elements))) - 1)
        return aggregate(steps, elements, scan_step)

    return let(values, scan)

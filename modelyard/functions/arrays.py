"""Expressions over array columns that hold vectors."""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    concat,
    forall,
    get,
    lit,
    sequence,
    sqrt,
    transform,
    try_divide,
    zip_with,
)

from modelyard.functions.batches import flatten_values
from modelyard.functions.numeric import as_column, is_finite


def indices(count: Column | int) -> Column:
    """Return the array 0, 1, ..., ``count - 1``. The count must be positive."""
    return sequence(lit(0), lit(count) - 1, lit(1))


def total(values: Column | str) -> Column:
    """Sum the elements of an array in double precision."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two arrays that have the same length in every row.

    Spark interprets array lambdas element by element. For long vectors, an Arrow UDF takes half the time.
    """

    @arrow_udf("double")
    def multiply(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(
            np.einsum(
                "ij,ij->i", *(flatten_values(arr).reshape(len(a), -1) for arr in (a, b))
            )
        )

    return multiply(left, right)


def squared_norm(values: Column | str) -> Column:
    """Compute the squared L2 norm of an array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the squared Euclidean distance between two arrays of equal length."""
    return squared_norm(zip_with(left, right, lambda a, b: a.cast("double") - b))


def l2_normalize(values: Column | str) -> Column:
    """Scale a non-zero vector to unit L2 norm."""
    norms = array_repeat(sqrt(squared_norm(values)), F.size(values))
    return zip_with(values, norms, lambda x, norm: try_divide(x, norm))


def all_finite(values: Column | str) -> Column:
    """Return whether an array is non-null and contains no null, NaN or infinite elements."""
    return coalesce(forall(values, is_finite), lit(False))


def first_argmax(values: Column | str) -> Column:
    """Return the zero-based index of the first maximum, ignoring nulls."""
    return array_position(values, array_max(values)) - 1


def standardise(values: Column | str, epsilon: float = 1e-5) -> Column:
    """Standardise an array as ``(x - mean) / sqrt(variance + epsilon)``, using the population variance."""
    size = F.size(values)
    # Subtract the first element so that a constant array yields exact zeros.
    shifted = transform(values, lambda x: x - get(values, 0))
    centred = zip_with(
        shifted, array_repeat(total(shifted) / size, size), lambda x, mean: x - mean
    )
    stddevs = array_repeat(sqrt(squared_norm(centred) / size + epsilon), size)
    return zip_with(centred, stddevs, lambda x, stddev: x / stddev)


def pad_sequence(ids: Column | str, length: int) -> Column:
    """Truncate or right-pad an array of ids with zeros to exactly ``length`` elements."""
    return F.slice(concat(ids, array_repeat(lit(0), length)), 1, length)


def one_hot(label: Column | str, num_classes: int) -> Column:
    """One-hot encode a label as an array with a 1 at the label's index."""
    return array(
        *[(as_column(label) == index).cast("int") for index in range(num_classes)]
    )


def sum_arrays(values: Column | str) -> Column:
    """Aggregate equal-length arrays into their element-wise sum, with a map-side combine."""
    return vector_to_array(Summarizer.sum(array_to_vector(as_column(values))))

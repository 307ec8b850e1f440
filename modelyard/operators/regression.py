"""Least squares and gradient descent computed from a single aggregation of means and covariances.

``features`` maps each weight name to its feature expression. Rows with a non-finite feature or target
are dropped.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    count,
    covar_pop,
    get,
    var_pop,
    when,
)

from modelyard.functions.batches import from_matrix, to_matrix
from modelyard.functions.numeric import finite

COLLINEARITY_TOLERANCE = 1e-12

# Maps the current gradient to the update to subtract from the weights.
Optimiser = Callable[[np.ndarray], np.ndarray]


def fit_least_squares(
    df: DataFrame,
    features: Mapping[str, Column],
    target: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit each ``by`` group and return ``row_count``, the weights, ``intercept`` and ``mean_squared_error``.

    The weights, intercept and error are null for groups without a unique solution.
    """
    width = len(features) + 1

    @arrow_udf("array<double>")
    def solve(counts: pa.Array, means: pa.Array, covariances: pa.Array) -> pa.Array:
        cov_matrices = np.nan_to_num(to_matrix(covariances, width**2)).reshape(
            -1, width, width
        )
        return from_matrix(
            _solve_normal_equations(
                counts.to_numpy(), to_matrix(means, width), cov_matrices
            )
        )

    fits = _aggregate_moments(df, features, target, by).withColumn(
        "fit", solve("row_count", "means", "covariances")
    )
    names = [*features, "intercept", "mean_squared_error"]
    return fits.select(
        *by,
        "row_count",
        *[finite(get("fit", index)).alias(name) for index, name in enumerate(names)],
    )


def trace_gradient_descent(
    df: DataFrame,
    features: Mapping[str, Column],
    target: Column,
    optimiser: Optimiser,
    steps: int,
    initial_weight: float,
) -> DataFrame:
    """Return the weights, ``intercept`` and MSE ``loss`` after each ``step`` of full-batch gradient descent.

    The full-batch gradient depends only on the means and covariances of the data, so the table is
    scanned once regardless of the number of steps.
    """
    moments = _aggregate_moments(df, features, target).first()
    trace = np.empty((steps if moments.row_count else 0, len(features) + 2))
    means = np.array(moments.means, float)
    covariances = np.array(moments.covariances, float).reshape(len(means), -1)

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        coeffs = np.append(weights[:-1], -1.0)
        error_cov = covariances @ coeffs
        bias = coeffs @ means + weights[-1]
        return coeffs @ error_cov + bias**2, 2 * np.append(
            error_cov[:-1] + bias * means[:-1], bias
        )

    weights = np.full(len(means), float(initial_weight))
    _, gradient = compute_loss_and_gradient(weights)
    for record in trace:
        weights = weights - optimiser(gradient)
        record[-1], gradient = compute_loss_and_gradient(weights)
        record[:-1] = weights
    columns = [np.arange(1, len(trace) + 1, dtype=np.int32), *trace.T]
    return df.sparkSession.createDataFrame(
        pa.table(columns, ["step", *features, "intercept", "loss"])
    )


def gradient_descent_optimiser(learning_rate: float) -> Optimiser:
    """Return an optimiser that scales the gradient by a fixed ``learning_rate``."""
    return lambda gradient: learning_rate * gradient


def _aggregate_moments(
    df: DataFrame,
    features: Mapping[str, Column],
    target: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    value_cols = {
        f"_v{index}": finite(value.cast("double"))
        for index, value in enumerate([*features.values(), target])
    }

    def covariance(a: str, b: str) -> Column:
        # Force a constant column's variance to exactly 0; rounding in the running means can make it nonzero.
        return (
            when(F.min(a) < F.max(a), var_pop(a)).otherwise(0.0)
            if a == b
            else covar_pop(a, b)
        )

    cov_exprs = {
        (a, b): covariance(a, b) for a in value_cols for b in value_cols if a <= b
    }
    return (
        df.withColumns(value_cols)
        .dropna(subset=list(value_cols))
        .groupBy(*by)
        .agg(
            count("*").alias("row_count"),
            array(*map(avg, value_cols)).alias("means"),
            array(
                *[
                    cov_exprs[min(a, b), max(a, b)]
                    for a in value_cols
                    for b in value_cols
                ]
            ).alias("covariances"),
        )
    )


def _solve_normal_equations(
    counts: np.ndarray, means: np.ndarray, covariances: np.ndarray
) -> np.ndarray:
    """Return rows of (*weights, intercept, MSE), with NaN where the features are constant or collinear."""
    cov_xx = covariances[:, :-1, :-1]
    cov_xy = covariances[:, :-1, -1]
    stddevs = np.sqrt(np.einsum("nii->ni", cov_xx))
    stddevs[stddevs == 0] = 1
    full_rank = (
        np.linalg.eigvalsh(cov_xx / stddevs[:, :, None] / stddevs[:, None, :])[:, 0]
        > COLLINEARITY_TOLERANCE
    )
    weights = np.full(cov_xy.shape, np.nan)
    weights[full_rank] = np.linalg.solve(cov_xx[full_rank], cov_xy[full_rank, :, None])[
        ..., 0
    ]
    intercepts = means[:, -1] - (weights * means[:, :-1]).sum(axis=1)
    residual_variance = np.maximum(
        covariances[:, -1, -1] - (weights * cov_xy).sum(axis=1), 0
    )
    # The fit is exact when there are no more rows than coefficients.
    return np.column_stack(
        [weights, intercepts, residual_variance * (counts > means.shape[1])]
    )

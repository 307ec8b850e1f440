"""Iterative imputation of missing values by regressing each column on the others (chained equations)."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, coalesce, col, isnull, lit

from modelyard.functions.batches import from_matrix, to_matrix
from modelyard.functions.numeric import sum_columns, finite
from modelyard.operators.moments import (
    MAX_PATTERN_COLUMNS,
    pattern_moments,
    second_moments,
    with_ones,
)

# The target column index and its regression weights: one per column, followed by the intercept.
ImputationStep = tuple[int, np.ndarray]


def impute(
    rows: DataFrame, columns: Sequence[str], iterations: int = 10, penalty: float = 1.0
) -> DataFrame:
    """Impute null and non-finite values in ``columns`` and record the per-row count in ``filled_cells``.

    Missing values are initialised to the column mean. Each iteration processes the incomplete columns,
    fewest missing values first. It fits a ridge regression on the rows where the column is observed and
    replaces the missing values with predictions. Observed values never change, and a column with no
    observed values stays null.
    """
    rows = rows.withColumns({name: finite(name) for name in columns})
    stats_exprs = F.count("*"), array(*map(F.count, columns)), array(*map(avg, columns))
    row_count, observed_counts, averages = rows.agg(*stats_exprs).first()
    means = {name: mean for name, mean in zip(columns, averages) if mean is not None}
    if not means:
        return rows.withColumn("filled_cells", lit(0))

    null_counts = [row_count - count for count in observed_counts if count]
    order = (
        sorted(
            (index for index, count in enumerate(null_counts) if count),
            key=null_counts.__getitem__,
        )
        * iterations
    )
    centred = [col(name) - mean for name, mean in means.items()]
    fit = _fit_single_pass if len(means) <= MAX_PATTERN_COLUMNS else _fit_multi_pass
    steps = fit(rows, centred, order, penalty)
    mean_vector = np.array(list(means.values()))

    @arrow_udf("array<double>")
    def estimate(vectors: pa.Array) -> pa.Array:
        return from_matrix(
            _apply_imputation_steps(steps, to_matrix(vectors, len(mean_vector)))
            + mean_vector
        )

    imputed_cols = {
        name: coalesce(name, col("_estimates")[index])
        for index, name in enumerate(means)
    }
    imputed_count = sum_columns(isnull(name).cast("int") for name in means)
    with_estimates = rows.withColumn("_estimates", estimate(array(*centred)))
    return with_estimates.withColumns(
        {**imputed_cols, "filled_cells": imputed_count}
    ).drop("_estimates")


def _solve_ridge(moments: np.ndarray, target: int, penalty: float) -> np.ndarray:
    inputs = np.delete(np.arange(len(moments)), target)
    slope_penalty = np.diag(np.append(np.full(len(inputs) - 1, penalty), 0))
    weights = np.zeros(len(moments))
    weights[inputs] = np.linalg.solve(
        moments[np.ix_(inputs, inputs)] + slope_penalty, moments[inputs, target]
    )
    return weights


def _apply_imputation_steps(
    refills: Sequence[ImputationStep], centred: np.ndarray
) -> np.ndarray:
    is_missing = np.isnan(centred)
    imputed = with_ones(np.nan_to_num(centred))
    for target, weights in refills:
        np.copyto(
            imputed[:, target],
            np.einsum("ij,j->i", imputed, weights),
            where=is_missing[:, target],
        )
    return imputed[:, :-1]


def _fit_single_pass(
    rows: DataFrame, centred: list[Column], visits: list[int], penalty: float
) -> list[ImputationStep]:
    """Fit all imputation steps from a single scan.

    A step applies the same linear map to all rows with the same missingness pattern, so each pattern's
    moments can be updated without rereading the data.
    """
    moments = pattern_moments(rows, centred)
    steps = []
    for target in visits:
        is_observed = moments.observed[:, target]
        weights = _solve_ridge(
            np.tensordot(is_observed, moments.sums, 1), target, penalty
        )
        cross_products = (moments.sums @ weights)[~is_observed]
        cross_products[:, target] = cross_products @ weights
        moments.sums[~is_observed, target, :] = moments.sums[
            ~is_observed, :, target
        ] = cross_products
        steps.append((target, weights))
    return steps


def _fit_multi_pass(
    rows: DataFrame, centred: list[Column], visits: list[int], penalty: float
) -> list[ImputationStep]:
    """Fit the steps for a wide table with one scan per regression, reapplying earlier steps each time."""
    steps = []
    for target in visits:
        observed_df = rows.filter(centred[target].isNotNull())
        moments = second_moments(
            observed_df,
            array(*centred),
            len(centred),
            partial(_apply_imputation_steps, steps),
        )
        steps.append((target, _solve_ridge(moments, target, penalty)))
    return steps

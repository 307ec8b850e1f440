"""Test imputation and feature scaling."""

import numpy as np
import pyarrow as pa
from pytest import approx

from modelyard.operators.imputation import impute
from modelyard.operators.scaling import (
    compute_column_bounds,
    inverse_scale_columns,
    scale_columns,
)
from modelyard.plans.recommenders.scores import PROFILE_COLUMNS, profile_impute
from tests.helpers import assert_rows_close, read_table_records, to_sorted_tuples


def impute_by_brute_force(matrix: np.ndarray, num_iterations: int) -> np.ndarray:
    missing = ~np.isfinite(matrix)
    imputed = np.where(missing, np.mean(matrix, axis=0, where=~missing), matrix)
    for column in list(np.argsort(missing.sum(axis=0), kind="stable")) * num_iterations:
        predictors = np.delete(imputed, column, axis=1)
        observed = ~missing[:, column]
        predictors = predictors - predictors[observed].mean(axis=0)
        coefficients = np.linalg.solve(
            predictors[observed].T @ predictors[observed] + np.eye(predictors.shape[1]),
            predictors[observed].T @ imputed[observed, column],
        )
        imputed[~observed, column] = (
            imputed[observed, column].mean() + predictors[~observed] @ coefficients
        )
    return np.column_stack([imputed, missing.sum(axis=1)])


def test_single_pass_imputation_matches_brute_force(spark, odd_dir):
    rows = sorted(
        (
            row
            for row in read_table_records(odd_dir, "purchase_scores")
            if row["email"] is not None
        ),
        key=lambda row: row["row_id"],
    )
    expected = impute_by_brute_force(
        np.array([[row[name] for name in PROFILE_COLUMNS] for row in rows], float), 10
    )
    assert np.array(to_sorted_tuples(profile_impute(spark, odd_dir), "row_id"))[
        :, 1:
    ] == approx(expected, abs=1e-6)


def test_all_null_column_is_not_imputed(spark):
    df = spark.createDataFrame(
        [(1, 2.0, None), (2, None, None), (3, 4.0, None)], "id int, a double, b double"
    )
    assert to_sorted_tuples(impute(df, ["a", "b"]), "id") == [
        (1, 2.0, None, 0),
        (2, 3.0, None, 1),
        (3, 4.0, None, 0),
    ]


def test_scaling_round_trip(spark):
    values = [(10.0, 7.0), (20.0, 7.0), (40.0, None)]
    df = spark.createDataFrame(values, "rising double, constant double")
    bounds = compute_column_bounds(df, df.columns)
    scaled_df = scale_columns(df, bounds, (-1.0, 1.0))
    assert_rows_close(
        to_sorted_tuples(scaled_df, "rising"),
        [(-1.0, -1.0), (-1 / 3, -1.0), (1.0, None)],
    )
    assert_rows_close(
        to_sorted_tuples(
            inverse_scale_columns(scaled_df, bounds, (-1.0, 1.0)), "rising"
        ),
        values,
    )

"""Test matrix factorisation models: objective convergence and consistency of scores with saved weights."""

import logging
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx
from modelyard.operators.factors.wide_fit import fit_wide_factors
from modelyard.plans.recommenders import scores, sql
from tests.helpers import records, to_sorted_tuples


def prediction(user: tuple, item: tuple, global_bias: float) -> float:
    return float(user[0] @ item[0] + user[1] + item[1] + global_bias)


def compute_optimal_objective(matrix: np.ndarray, reg_param: float) -> float:
    """Compute the minimum objective at full rank, where the problem is convex, by singular value thresholding."""
    observed = ~np.isnan(matrix)
    values = np.nan_to_num(matrix)
    interaction = np.zeros(matrix.shape)
    user_bias = np.zeros((len(matrix), 1))
    item_bias = 0.0
    global_bias = 0.0
    for _ in range(5000):
        global_bias = (
            observed * (values - interaction - user_bias - item_bias)
        ).sum() / observed.sum()
        user_bias = (observed * (values - interaction - item_bias - global_bias)).sum(
            1, keepdims=True
        ) / (observed.sum(1, keepdims=True) + reg_param)
        item_bias = (observed * (values - interaction - user_bias - global_bias)).sum(
            0
        ) / (observed.sum(0) + reg_param)
        u, singular_values, vt = np.linalg.svd(
            np.where(
                observed, values - user_bias - item_bias - global_bias, interaction
            ),
            False,
        )
        singular_values = np.maximum(singular_values - reg_param, 0)
        interaction = u * singular_values @ vt
    squared_error = (
        observed * (values - interaction - user_bias - item_bias - global_bias) ** 2
    ).sum()
    return squared_error + reg_param * (
        2 * singular_values.sum() + (user_bias**2).sum() + (item_bias**2).sum()
    )


@pytest.fixture(scope="module")
def matrix():
    rng = np.random.default_rng(1)
    values = (
        3
        + rng.normal(size=(60, 2)) @ rng.normal(size=(2, 6))
        + rng.normal(0, 0.3, (60, 6))
    )
    values[:, 1:][rng.random((60, 5)) < 0.4] = np.nan
    return values


def matrix_to_ratings(matrix: np.ndarray) -> list[tuple]:
    return [
        (int(user), f"p{item}", float(matrix[user, item]))
        for user, item in np.argwhere(~np.isnan(matrix))
    ]


def get_shuffled_columns(plan) -> list[set[str]]:
    """Return the column names of each Exchange node in a physical plan, excluding cached subplans."""
    exchange_columns = (
        [set(plan.schema().fieldNames())] if "Exchange" in plan.nodeName() else []
    )
    children = plan.children()
    return exchange_columns + [
        names
        for i in range(children.size())
        for names in get_shuffled_columns(children.apply(i))
    ]


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def track_shuffle_files(spark, func, tracked_files: set[Path]):
    """Wrap `func` to record the new shuffle files left by each call in `tracked_files`."""

    def wrapper(*args):
        files_before = list_shuffle_files(spark)
        result = func(*args)
        tracked_files.update(list_shuffle_files(spark) - files_before)
        return result

    return wrapper


def test_cold_start_customers_and_products_get_predictions(spark):
    wide_df = spark.createDataFrame(
        [("a", 2.0, None), ("b", 4.0, None), ("c", None, None)],
        "email string, x double, y double",
    )
    predictions_df = fit_wide_factors(wide_df, "email", ["x", "y"]).complete(
        wide_df.select("email"), "email", ["x", "y"]
    )
    assert to_sorted_tuples(predictions_df, "email")[2] == (
        "c",
        approx(3.0),
        approx(3.0),
    )

"""Test forecasts and regressions against NumPy reference implementations."""

import math
from collections import defaultdict

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import col, expr, when
from pytest import approx

from modelyard.operators.forecasting import Forecaster
from modelyard.operators.model_forecasting import ModelForecaster
from modelyard.operators.regression import (
    trace_gradient_descent,
    fit_least_squares,
    gradient_descent_optimiser,
)
from modelyard.plans.forecasting import nonlinear, regressions, series
from modelyard.sources.tables import read_table
from tests.helpers import (
    assert_rows_close,
    records,
    read_table_records,
    to_sorted_tuples,
)


def read_series(data_dir: str) -> dict[str, dict]:
    """Return the latest finite amount per series and month, with months in chronological order."""
    valid_rows = [
        row
        for row in read_table_records(data_dir, "monthly_series")
        if row["amount"] is not None and math.isfinite(row["amount"])
    ]
    amounts = defaultdict(dict)
    for row in sorted(
        valid_rows,
        key=lambda row: (
            row["series_id"],
            row["month_start"],
            row["reported_at"],
            row["amount"],
        ),
    ):
        amounts[row["series_id"]][row["month_start"]] = row["amount"]
    return amounts


def scaled(amounts: dict) -> np.ndarray:
    differences = np.diff(list(amounts.values()))
    return 2 * (differences - differences.min()) / (np.ptp(differences) or 1) - 1


def read_finite_scores(data_dir: str, *columns: str) -> np.ndarray:
    values = np.array(
        [
            [row[column] for column in columns]
            for row in read_table_records(data_dir, "purchase_scores")
        ],
        float,
    )
    return values[np.isfinite(values).all(axis=1)]


def fit_with_numpy(features: list[np.ndarray], target: np.ndarray) -> list[float]:
    design_matrix = np.column_stack([*features, np.ones(len(target))])
    weights = np.linalg.lstsq(design_matrix, target)[0]
    return [*weights.tolist(), float(np.mean((design_matrix @ weights - target) ** 2))]


def test_linear_fit_and_recursive_forecast_match_numpy(spark, odd_dir):
    eligible_series = {
        series_id: amounts
        for series_id, amounts in read_series(odd_dir).items()
        if len(amounts) >= 13
    }
    windows = np.concatenate(
        [
            sliding_window_view(scaled(amounts), 13)
            for amounts in eligible_series.values()
            if len(amounts) > 13
        ]
    )
    *weights, intercept, _ = fit_with_numpy([windows[:, :12]], windows[:, 12])
    fitted_rows = to_sorted_tuples(
        series.forecast_linear_fit(spark, odd_dir), "series_id", "month_start"
    )
    assert [row[3] for row in fitted_rows] == approx(
        windows[:, :12] @ weights + intercept, abs=1e-9
    )

    expected = []
    for series_id, amounts in eligible_series.items():
        scaled_diffs = list(scaled(amounts))
        differences = np.diff(list(amounts.values()))
        amount = amounts[max(amounts)]
        for step in range(1, 101):
            scaled_diffs.append(float(np.dot(scaled_diffs[-12:], weights) + intercept))
            amount += float(
                differences.min() + (scaled_diffs[-1] + 1) / 2 * np.ptp(differences)
            )
            expected.append((series_id, step, scaled_diffs[-1], amount))
    assert_rows_close(
        to_sorted_tuples(
            series.forecast_recursive(spark, odd_dir), "series_id", "step"
        ),
        expected,
    )


def test_linear_trend_is_extrapolated_with_minimum_norm_weights(spark, odd_dir, output):
    linear_df = read_table(spark, odd_dir, "monthly_series").filter(
        "series_id = 'straight'"
    )
    rows = records(
        series.forecast_series(linear_df, output, window=3, horizon=2), "month_start"
    )
    assert [
        (row["kind"], str(row["month_start"]), row["predicted_amount"])
        for row in rows[-3:]
    ] == [
        ("fit", "2017-04-01", 270.0),
        ("forecast", "2017-05-01", 280.0),
        ("forecast", "2017-06-01", 290.0),
    ]
    assert Forecaster.load(spark, f"{output}/model").weights == approx([0.25] * 3)
    assert to_sorted_tuples(spark.read.parquet(f"{output}/bounds")) == [
        ("straight", 0.0, 10.0, 10.0)
    ]


def test_model_explains_most_of_the_variance(spark, sample_dir):
    fitted_rows = records(
        series.monthly_forecast(spark, sample_dir).filter("kind = 'fit'"),
        "series_id",
        "month_start",
    )
    targets = np.concatenate(
        [
            scaled(amounts)[12:]
            for amounts in read_series(sample_dir).values()
            if len(amounts) > 1
        ]
    )
    assert (
        np.mean((targets - [row["scaled_prediction"] for row in fitted_rows]) ** 2)
        < 0.5 * targets.var()
    )


def test_backtest_outperforms_naive_baseline(spark, sample_dir):
    rows = np.array(
        [
            row[3:]
            for row in to_sorted_tuples(
                series.forecast_backtest(spark, sample_dir), "series_id", "step"
            )
        ]
    )
    actual, naive, predicted = rows.T.reshape(3, -1, 12)
    trailing_amounts = np.array(
        [
            list(amounts.values())[-13:]
            for amounts in read_series(sample_dir).values()
            if len(amounts) >= 26
        ]
    )
    assert (actual == trailing_amounts[:, 1:]).all() and (
        naive == trailing_amounts[:, :1]
    ).all()
    assert (
        np.mean(
            ((predicted - actual) ** 2).sum(axis=1)
            < ((naive - actual) ** 2).sum(axis=1)
        )
        > 0.75
    )


def test_holdout_amounts_do_not_leak_into_backtest_predictions(spark, odd_dir):
    reports_df = read_table(spark, odd_dir, "monthly_series")
    is_holdout = (col("series_id") == "restated") & (col("month_start") >= "2018-01-01")
    perturbed_df = reports_df.withColumn(
        "amount", when(is_holdout, 1000).otherwise(1) * col("amount")
    )
    assert_rows_close(
        *(
            to_sorted_tuples(series.backtest(df).drop("amount"), "series_id", "step")
            for df in (perturbed_df, reports_df)
        )
    )


def test_quadratic_fit_matches_numpy(spark, odd_dir):
    expected = []
    for series_id, amounts in read_series(odd_dir).items():
        months = np.array([month.year * 12.0 + month.month for month in amounts])
        offsets = months - months[0]
        fit = (
            fit_with_numpy([offsets**2, offsets], np.array(list(amounts.values())))
            if len(offsets) > 2
            else [None] * 4
        )
        expected.append((series_id, len(offsets), *fit))
    assert_rows_close(
        to_sorted_tuples(regressions.quadratic_fit(spark, odd_dir), "series_id"),
        expected,
    )


def test_multiple_regression_matches_numpy(spark, odd_dir):
    *features, target = read_finite_scores(
        odd_dir, "news_daily", "book_novel", "course_code", "recency"
    ).T
    assert_rows_close(
        to_sorted_tuples(regressions.multiple_fit(spark, odd_dir)),
        [(len(target), *fit_with_numpy(features, target))],
    )


@pytest.mark.parametrize(
    ("rows", "second", "expected"),
    [
        (100, "id * id", (12.0, 8.0, 20.0, 0.0)),
        (100, "3 * id + 1", None),
        (100, "0.1", None),
        (0, "id * id", None),
    ],
)
def test_least_squares_recovers_known_weights_unless_rank_deficient(
    spark, rows, second, expected
):
    fit_df = fit_least_squares(
        spark.range(rows),
        {"a": col("id"), "b": expr(second)},
        expr("8 * id * id + 12 * id + 20"),
    )
    assert_rows_close(
        to_sorted_tuples(fit_df), [(rows, *(expected or [None] * 4))], tolerance=1e-6
    )


def test_adam_trace_matches_full_batch_reference(spark, odd_dir):
    x, y = read_finite_scores(odd_dir, "news_daily", "recency").T
    design_matrix = np.column_stack([x * x, x, np.ones(len(x))])
    weights = np.full(3, 50.0)
    first_moment = 0
    second_moment = 0
    expected = []
    for step in range(1, 1001):
        gradient = 2 * design_matrix.T @ (design_matrix @ weights - y) / len(y)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights = weights - 0.1 * first_moment / (1 - 0.9**step) / (
            np.sqrt(second_moment / (1 - 0.999**step)) + 1e-7
        )
        expected.append(
            (
                step,
                *weights.tolist(),
                float(np.mean((design_matrix @ weights - y) ** 2)),
            )
        )
    trace = to_sorted_tuples(regressions.quadratic_adam_trace(spark, odd_dir), "step")
    assert len(trace) == 8000
    assert_rows_close(trace[:1000], expected)


def test_gradient_descent_trace_is_empty_for_empty_input(spark):
    assert (
        trace_gradient_descent(
            spark.range(0),
            {"slope": col("id")},
            col("id"),
            gradient_descent_optimiser(0.1),
            5,
            50,
        ).count()
        == 0
    )


def test_custom_regressor_forecast_matches_per_series_reference(spark, odd_dir, output):
    reports_df = read_table(spark, odd_dir, "monthly_series")
    expected = []
    forecast_df = nonlinear.forecast_with_model(
        reports_df, DecisionTreeRegressor(), output, horizon=14
    )
    for kind, holdout_size, horizon, min_length in [
        ("backtest", 12, 12, 26),
        ("forecast", 0, 14, 13),
    ]:
        full_series = {
            series_id: [*history.values()]
            for series_id, history in read_series(odd_dir).items()
            if len(history) >= min_length
        }
        train_series = {
            series_id: dict(enumerate(amounts[: len(amounts) - holdout_size]))
            for series_id, amounts in full_series.items()
        }
        windows = np.vstack(
            [
                sliding_window_view(scaled(history), 13)
                for history in train_series.values()
                if len(history) > 13
            ]
        )
        *weights, intercept, _ = fit_with_numpy([windows[:, :12]], windows[:, 12])
        (tree,) = ModelForecaster.load(spark, f"{output}/{kind}/model").model.stages
        for series_id, history in train_series.items():
            differences, amounts = np.diff(list(history.values())), np.full(
                2, history[len(history) - 1]
            )
            tree_values = list(scaled(history))
            linear_values = list(scaled(history))
            for step in range(1, horizon + 1):
                tree_values.append(tree.predict(Vectors.dense(tree_values[-12:])))
                linear_values.append(np.dot(linear_values[-12:], weights) + intercept)
                normalised_diffs = (
                    np.array([tree_values[-1], linear_values[-1]]) + 1
                ) / 2
                amounts += differences.min() + normalised_diffs * np.ptp(differences)
                actual = (
                    full_series[series_id][len(history) + step - 1]
                    if holdout_size
                    else None
                )
                expected.append(
                    (kind, series_id, step, actual, tree_values[-1], *amounts)
                )
    assert_rows_close(
        to_sorted_tuples(forecast_df, "kind", "series_id", "step"), expected, 1e-6
    )


def test_random_forest_outperforms_naive_baseline(spark, sample_dir, output):
    reports_df = read_table(spark, sample_dir, "monthly_series")
    nonlinear.forecast_with_model(
        reports_df, nonlinear.default_regressor(), output, horizon=1
    )
    errors = spark.read.parquet(f"{output}/backtest_errors").collect()
    assert np.mean([row.model_error < row.naive_error for row in errors]) > 0.85
    assert (
        np.median(
            [row.model_error / row.linear_error for row in errors if row.linear_error]
        )
        < 1.5
    )


def test_insufficient_training_history_returns_no_forecast(spark, odd_dir, output):
    reports_df = read_table(spark, odd_dir, "monthly_series").filter(
        "series_id IN ('thirteen', 'pair')"
    )
    assert (
        nonlinear.forecast_with_model(
            reports_df, DecisionTreeRegressor(), output
        ).count()
        == 0
    )

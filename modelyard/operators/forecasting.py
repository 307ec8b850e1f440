"""A linear autoregressive model shared by all series. Inputs come from ``series.compute_scaled_differences``."""

from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_append,
    array_prepend,
    array_repeat,
    col,
    element_at,
    get,
    isnotnull,
    isnull,
    lead,
    lit,
    posexplode,
)

from modelyard.functions.numeric import sum_columns
from modelyard.operators.moments import second_moments
from modelyard.operators.scaling import inverse_rescale
from modelyard.operators.series import (
    SCALED_RANGE,
    lagged_values,
    ordered_series_window,
    add_sliding_windows,
    series_window,
)
from modelyard.sources.folders import read_settings, write_settings

RANK_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Forecaster:
    """Predicts the next scaled difference from its lags. ``weights`` are ordered from oldest to newest."""

    weights: list[float]
    intercept: float
    window_count: int
    mean_squared_error: float | None

    @classmethod
    def fit(cls, differences: DataFrame, window_size: int) -> Self:
        """Fit minimum-norm least squares over the sliding windows of all series in a single pass."""
        examples = add_sliding_windows(differences, "scaled", window_size)
        moments = second_moments(
            examples, array_prepend("window", col("scaled")), window_size + 1
        )
        solution = (
            np.linalg.pinv(moments[1:, 1:], RANK_TOLERANCE, hermitian=True)
            @ moments[1:, 0]
        )
        count = round(moments[-1, -1])
        mse = (
            float(max(moments[0, 0] - solution @ moments[1:, 0], 0.0) / count)
            if count
            else None
        )
        return cls(solution[:-1].tolist(), float(solution[-1]), count, mse)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the coefficients and the training error."""
        write_settings(spark, folder, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by ``save``."""
        return cls(**read_settings(spark, folder))

    def fitted(self, differences: DataFrame) -> DataFrame:
        """Add ``scaled_prediction`` and ``predicted_amount`` to every month that has a full window."""
        windows = add_sliding_windows(differences, "scaled", len(self.weights))
        predictions = windows.withColumn(
            "scaled_prediction", self._next_value(col("window"))
        )
        amount = col("previous") + _predicted_difference()
        return predictions.withColumn("predicted_amount", amount).drop("window")

    def forecast(self, differences: DataFrame, horizon: int) -> DataFrame:
        """Recursively forecast ``horizon`` steps ahead for each series that has a full window.

        Returns ``series_id``, ``step``, ``month_start``, ``scaled_prediction`` and ``predicted_amount``.
        """
        window_size = len(self.weights)
        extended_window = aggregate(
            array_repeat(lit(0), horizon),
            col("window"),
            lambda acc, _: array_append(acc, self._next_value(acc)),
        )
        return build_forecast_rows(
            latest_windows(differences, window_size),
            F.slice(extended_window, window_size + 1, horizon),
        )

    def _next_value(self, values: Column) -> Column:
        indexed_weights = enumerate(self.weights, start=-len(self.weights))
        return (
            sum_columns(
                element_at(values, index) * weight for index, weight in indexed_weights
            )
            + self.intercept
        )


def latest_windows(differences: DataFrame, window_size: int) -> DataFrame:
    """Return each series' latest month with its last ``window_size`` scaled differences as ``window``.

    Series that are too short for a full window are dropped.
    """
    return (
        differences.withColumn("window", lagged_values("scaled", window_size, skip=0))
        .withColumn("following", lead("month_start").over(ordered_series_window()))
        .filter(isnull("following") & isnotnull(get("window", 0)))
        .select("series_id", "month_start", "amount", "minimum", "maximum", "window")
    )


def build_forecast_rows(latest_df: DataFrame, predictions: Column) -> DataFrame:
    """Explode an array of predicted scaled differences into one row per ``step`` after ``latest_windows``."""
    steps = latest_df.select(
        "*", posexplode(predictions).alias("index", "scaled_prediction")
    )
    cumulative_window = (
        series_window().orderBy("index").rowsBetween(Window.unboundedPreceding, 0)
    )
    step = col("index") + 1
    return steps.select(
        "series_id",
        step.alias("step"),
        add_months("month_start", step).alias("month_start"),
        "scaled_prediction",
        (col("amount") + F.sum(_predicted_difference()).over(cumulative_window)).alias(
            "predicted_amount"
        ),
    )


def _predicted_difference() -> Column:
    return inverse_rescale(
        col("scaled_prediction"), col("minimum"), col("maximum"), SCALED_RANGE
    )

"""Operators for monthly time series stored as rows of ``series_id``, ``month_start`` and ``amount``.

Reports are first deduplicated to one row per series and month. This bounds each window partition by the
number of months, so frequently reported series do not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, isnotnull, lag, min_by, struct, when

from modelyard.functions.numeric import is_finite
from modelyard.operators.scaling import rescale

SCALED_RANGE = (-1.0, 1.0)


def series_window() -> WindowSpec:
    """Return a window partitioned by series."""
    return Window.partitionBy("series_id")


def ordered_series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by month, oldest first."""
    return series_window().orderBy("month_start")


def get_latest_amounts(reports: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return the latest finite amount by ``reported_at`` per series and month. Ties go to the largest amount.

    Months without a finite amount are dropped, or kept with a null amount if ``keep_empty`` is set.
    """
    is_valid = is_finite("amount")
    latest = F.max(when(is_valid, struct("reported_at", "amount")))["amount"].alias(
        "amount"
    )
    return (
        (reports if keep_empty else reports.filter(is_valid))
        .groupBy("series_id", "month_start")
        .agg(latest)
    )


def lagged_values(column: str, count: int, skip: int = 1) -> Column:
    """Return an array of ``count`` lagged values, oldest first, ending ``skip`` rows before the current row."""
    window = ordered_series_window()
    return array(
        *[
            lag(column, offset).over(window)
            for offset in reversed(range(skip, skip + count))
        ]
    )


def add_lag_features(amounts: DataFrame, lags: int) -> DataFrame:
    """Add ``lag_1`` to ``lag_<lags>``, dropping rows where ``lag_<lags>`` is null."""
    window = ordered_series_window()
    lagged = amounts.withColumns(
        {
            f"lag_{offset}": lag("amount", offset).over(window)
            for offset in range(1, lags + 1)
        }
    )
    return lagged.dropna(subset=f"lag_{lags}")


def add_sliding_windows(df: DataFrame, column: str, length: int) -> DataFrame:
    """Add ``window``, an array of the previous ``length`` values, dropping rows with too little history."""
    return df.withColumn("window", lagged_values(column, length)).filter(
        isnotnull(get("window", 0))
    )


def compute_scaled_differences(amounts: DataFrame) -> DataFrame:
    """Add each month's ``difference`` from the ``previous`` amount, dropping the first month of each series.

    ``scaled`` is the difference min-max scaled to -1..1 using the per-series ``minimum`` and ``maximum``.
    """
    window = series_window()
    return (
        amounts.withColumn("previous", lag("amount").over(ordered_series_window()))
        .dropna(subset="previous")
        .withColumn("difference", col("amount") - col("previous"))
        .withColumns(
            {
                "minimum": F.min("difference").over(window),
                "maximum": F.max("difference").over(window),
            }
        )
        .withColumn(
            "scaled",
            rescale(col("difference"), col("minimum"), col("maximum"), SCALED_RANGE),
        )
    )


def compute_series_bounds(amounts: DataFrame) -> DataFrame:
    """Return each series' first amount and difference bounds, for inverting ``compute_scaled_differences``."""
    differences = amounts.withColumn(
        "difference", col("amount") - lag("amount").over(ordered_series_window())
    )
    return differences.groupBy("series_id").agg(
        min_by("amount", "month_start").alias("first_amount"),
        F.min("difference").alias("minimum"),
        F.max("difference").alias("maximum"),
    )

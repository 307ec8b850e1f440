"""Feature preparation and forecasting for the monthly revenue of every product and outlet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, first, lit, row_number

from modelyard.functions.arrays import standardise
from modelyard.operators.forecasting import Forecaster
from modelyard.operators.series import (
    ordered_series_window,
    add_lag_features,
    get_latest_amounts,
    compute_scaled_differences,
    compute_series_bounds,
    add_sliding_windows,
    series_window,
)
from modelyard.sources.folders import materialise, new_output_folder
from modelyard.sources.tables import read_table

WINDOW = 12
HORIZON = 100
HOLDOUT_MONTHS = 12


def _read_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_amounts(read_table(spark, data_dir, "monthly_series"))


def forecast_series(
    reports: DataFrame, output_dir: str, window: int = WINDOW, horizon: int = HORIZON
) -> DataFrame:
    """Fit a one-step-ahead model on all series, save the ``model`` and ``bounds``, and return predictions.

    Rows of kind 'fit' are in-sample one-step-ahead predictions; rows of kind 'forecast' cover future months.
    """
    spark = reports.sparkSession
    amounts = materialise(get_latest_amounts(reports))
    differences = compute_scaled_differences(amounts)
    compute_series_bounds(amounts).write.parquet(f"{output_dir}/bounds")
    Forecaster.fit(differences, window).save(spark, f"{output_dir}/model")
    model = Forecaster.load(spark, f"{output_dir}/model")
    fitted, forecasts = (
        df.select(
            "series_id",
            "month_start",
            lit(kind).alias("kind"),
            "scaled_prediction",
            "predicted_amount",
        )
        for kind, df in [
            ("fit", model.fitted(differences)),
            ("forecast", model.forecast(differences, horizon)),
        ]
    )
    return fitted.union(forecasts)


def split_backtest(
    amounts: DataFrame, window: int, holdout_months: int
) -> tuple[DataFrame, DataFrame]:
    """Split each sufficiently long series into training rows and a holdout of its last ``holdout_months`` rows.

    Holdout rows include their forecast ``step`` and a ``naive_amount`` baseline (the last training amount).
    """
    series_length = count("*").over(series_window())
    step = (
        row_number().over(ordered_series_window()) - series_length + holdout_months
    ).cast("int")
    numbered = amounts.withColumns(
        {"step": step, "known": series_length - holdout_months}
    )
    # A series needs one full window of differences, plus one more as the training target.
    eligible = materialise(numbered.filter(col("known") >= window + 2).drop("known"))
    naive_amount = first("amount").over(ordered_series_window()).alias("naive_amount")
    actuals = eligible.filter(col("step") >= 0).select(
        "series_id", "step", "month_start", "amount", naive_amount
    )
    return eligible.filter(col("step") <= 0).drop("step"), actuals.filter(
        col("step") > 0
    )


def backtest(
    reports: DataFrame, window: int = WINDOW, holdout_months: int = HOLDOUT_MONTHS
) -> DataFrame:
    """Forecast the holdout from ``split_backtest`` using the training rows, and join to the actual amounts."""
    train, holdout = split_backtest(get_latest_amounts(reports), window, holdout_months)
    differences = compute_scaled_differences(train)
    predictions = Forecaster.fit(differences, window).forecast(
        differences, holdout_months
    )
    return holdout.join(
        predictions.select("series_id", "step", "predicted_amount"),
        ["series_id", "step"],
    )


def monthly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference, scale and lag the monthly series, fit a one-step-ahead model and forecast 100 months."""
    return forecast_series(
        read_table(spark, data_dir, "monthly_series"),
        new_output_folder(spark, "monthly_forecast"),
    )


def series_difference_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make the series stationary with first differences scaled to [-1, 1], and save the bounds for inversion."""
    amounts = materialise(_read_amounts(spark, data_dir))
    compute_series_bounds(amounts).write.parquet(
        f"{new_output_folder(spark, 'series_difference_scale')}/bounds"
    )
    return compute_scaled_differences(amounts).select(
        "series_id", "month_start", "amount", "difference", "scaled"
    )


def series_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous twelve amounts as lag features to each month of every series."""
    return add_lag_features(
        get_latest_amounts(
            read_table(spark, data_dir, "monthly_series"), keep_empty=True
        ),
        WINDOW,
    )


def series_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding windows of twelve amounts, raw and standardised, with the next amount as the target."""
    return add_sliding_windows(_read_amounts(spark, data_dir), "amount", WINDOW).select(
        "series_id",
        "month_start",
        col("window").alias("past_amounts"),
        standardise("window").alias("standardised"),
        col("amount").alias("next_amount"),
    )


def forecast_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one linear autoregressive model for all series, and return its in-sample predictions."""
    differences = compute_scaled_differences(_read_amounts(spark, data_dir))
    model = Forecaster.fit(differences, WINDOW)
    model.save(spark, f"{new_output_folder(spark, 'forecast_linear_fit')}/model")
    fitted = model.fitted(differences).withColumnRenamed("scaled_prediction", "fitted")
    return fitted.select("series_id", "month_start", "scaled", "fitted")


def forecast_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast every series 100 months ahead with the shared linear model."""
    differences = compute_scaled_differences(_read_amounts(spark, data_dir))
    model = Forecaster.fit(differences, WINDOW)
    return model.forecast(differences, HORIZON if model.window_count else 0).drop(
        "month_start"
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last year of each series and forecast it, alongside a naive last-value baseline."""
    return backtest(read_table(spark, data_dir, "monthly_series"))

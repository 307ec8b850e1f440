"""Forecast monthly series with a non-linear model and backtest it against the linear baseline."""

from pyspark.ml import Estimator
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from modelyard.operators.forecasting import Forecaster
from modelyard.operators.model_forecasting import ModelForecaster
from modelyard.operators.series import (
    get_latest_amounts,
    compute_scaled_differences,
    compute_series_bounds,
)
from modelyard.plans.forecasting.series import (
    HOLDOUT_MONTHS,
    HORIZON,
    WINDOW,
    split_backtest,
)
from modelyard.session import map_concurrently
from modelyard.sources.folders import materialise, new_output_folder, store_table
from modelyard.sources.tables import read_table

STEP_KEY = ["series_id", "step"]
ERROR_COLUMNS = {
    "model_error": "predicted_amount",
    "linear_error": "linear_amount",
    "naive_error": "naive_amount",
}


def default_regressor() -> Estimator:
    """Return a random forest, whose predictions stay within the training range in recursive forecasts."""
    return RandomForestRegressor(
        numTrees=20,
        maxDepth=8,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.7",
        seed=0,
    )


def forecast_with_model(
    reports: DataFrame,
    regressor: Estimator,
    output: str,
    window: int = WINDOW,
    horizon: int = HORIZON,
    holdout_months: int = HOLDOUT_MONTHS,
) -> DataFrame:
    """Backtest and forecast with both ``regressor`` and the linear baseline.

    Rows with ``kind`` 'forecast' extend each series. 'backtest' rows predict its last ``holdout_months``
    values, with the actuals in ``amount``; the holdout is excluded from training and scaling to avoid
    leakage. A kind has no rows if no series is long enough to train on.

    Writes ``<kind>/model``, ``<kind>/linear_model``, ``<kind>/bounds``, the per-series ``backtest_errors``
    and the returned ``predictions``.
    """
    spark = reports.sparkSession
    amounts = materialise(get_latest_amounts(reports))
    train_amounts, actuals = split_backtest(amounts, window, holdout_months)

    def fit_and_forecast(task: tuple[str, DataFrame, int]) -> DataFrame:
        kind, history, steps = task
        differences = materialise(compute_scaled_differences(history))
        compute_series_bounds(history).write.parquet(f"{output}/{kind}/bounds")
        linear = Forecaster.fit(differences, window)
        if linear.window_count:
            linear.save(spark, f"{output}/{kind}/linear_model")
            ModelForecaster.fit(differences, window, regressor).save(
                spark, f"{output}/{kind}/model"
            )
            model = ModelForecaster.load(spark, f"{output}/{kind}/model")
        else:
            model, steps = linear, 0
        baseline = linear.forecast(differences, steps).selectExpr(
            *STEP_KEY, "predicted_amount AS linear_amount"
        )
        joined = model.forecast(differences, steps).join(baseline, STEP_KEY)
        return materialise(joined.drop("month_start").withColumn("kind", lit(kind)))

    tasks = [
        ("forecast", amounts, horizon),
        ("backtest", train_amounts, holdout_months),
    ]
    forecasts, backtests = map_concurrently(spark, fit_and_forecast, tasks)
    backtest_results = backtests.join(actuals, STEP_KEY)
    backtest_errors(backtest_results).write.parquet(f"{output}/backtest_errors")
    columns = [
        "kind",
        *STEP_KEY,
        "amount",
        "scaled_prediction",
        "predicted_amount",
        "linear_amount",
    ]
    predictions = forecasts.unionByName(
        backtest_results, allowMissingColumns=True
    ).select(columns)
    return store_table(predictions, f"{output}/predictions")


def backtest_errors(backtest_results: DataFrame) -> DataFrame:
    """Compute per-series mean squared error for the model, the linear baseline and the naive forecast."""
    errors = [
        avg((col(column) - col("amount")) ** 2).alias(name)
        for name, column in ERROR_COLUMNS.items()
    ]
    return backtest_results.groupBy("series_id").agg(*errors)


def forecast_nonlinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one non-linear, one-step-ahead model across all series, backtest it and forecast 100 months."""
    output = new_output_folder(spark, "forecast_nonlinear")
    return forecast_with_model(
        read_table(spark, data_dir, "monthly_series"), default_regressor(), output
    )

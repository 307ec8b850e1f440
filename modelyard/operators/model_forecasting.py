"""Recursive forecasting with any MLlib regressor as a one-step-ahead model shared by all series.

Inputs come from ``series.compute_scaled_differences``. Forecasting keeps one row per series and applies the
model to all series once per step, without a shuffle. Checkpointing every few steps keeps the query plan short
and protects against executor loss.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col

from modelyard.operators.forecasting import build_forecast_rows, latest_windows
from modelyard.operators.series import add_sliding_windows
from modelyard.operators.skew import ensure_min_partitions
from modelyard.sources.folders import materialise, read_settings, write_settings

STEPS_PER_CHECKPOINT = 10


@dataclass(frozen=True)
class ModelForecaster:
    """Forecaster whose ``model`` predicts a scaled difference from the previous ``window`` values, oldest first."""

    model: PipelineModel
    window: int

    @classmethod
    def fit(cls, differences: DataFrame, window: int, regressor: Estimator) -> Self:
        """Fit a regressor or pipeline on the sliding windows of all series, as ``features`` and ``label``."""
        windows = add_sliding_windows(differences, "scaled", window)
        train_df = windows.select(
            array_to_vector("window").alias("features"), col("scaled").alias("label")
        )
        stages = (
            regressor.getStages() if isinstance(regressor, Pipeline) else [regressor]
        )
        return cls(
            Pipeline(stages=stages)
            .copy()
            .fit(ensure_min_partitions(materialise(train_df))),
            window,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the pipeline model, then the window length, to ``folder``."""
        self.model.save(f"{folder}/pipeline")
        write_settings(spark, folder, {"window": self.window})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a forecaster written by ``save``."""
        return cls(
            PipelineModel.load(f"{folder}/pipeline"), **read_settings(spark, folder)
        )

    def forecast(self, differences: DataFrame, horizon: int) -> DataFrame:
        """Forecast ``horizon`` steps for each series with a full window, feeding each ``prediction`` back in.

        Returns the same columns as ``Forecaster.forecast``.
        """
        series = latest_windows(differences, self.window)
        features = array_to_vector(F.slice("window", -self.window, self.window))
        extended_window = array_append("window", col("prediction")).alias("window")
        columns = [
            extended_window if name == "window" else col(name)
            for name in series.columns
        ]
        for start_step in range(0, horizon, STEPS_PER_CHECKPOINT):
            for _ in range(min(STEPS_PER_CHECKPOINT, horizon - start_step)):
                series = self.model.transform(
                    series.withColumn("features", features)
                ).select(columns)
            series = materialise(series)
        return build_forecast_rows(series, F.slice("window", self.window + 1, horizon))

"""Streaming tag prediction for event sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from modelyard.plans.events.classifier import EventModel
from modelyard.sources.folders import exists
from modelyard.streaming.batches import for_each_batch, write_idempotent

PREDICTION_SCHEMA = (
    "sequence_id bigint, token_ids array<int>, prob double, predicted int"
)


def score_sequence_stream(
    sequences_df: DataFrame,
    model_folder: str,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score every sequence, including late arrivals, with a saved model and append to ``predictions``.

    Each batch is staged and then renamed to a partition keyed by batch ID, so replays are idempotent.
    """
    spark = sequences_df.sparkSession
    model = EventModel.load(spark, model_folder)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions_df = model.predict(batch_df).select(
            "sequence_id", "token_ids", "prob", "predicted"
        )
        write_idempotent(predictions_df, output, f"predictions/batch={batch_id}")

    return for_each_batch(sequences_df, score_batch, output, trigger_interval)


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read all predictions written so far by ``score_sequence_stream``."""
    if not exists(spark, f"{output}/predictions"):
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    return (
        spark.read.schema(PREDICTION_SCHEMA)
        .parquet(f"{output}/predictions")
        .drop("batch")
    )

"""Shared streaming helpers: Parquet file sources and checkpointed micro-batch processing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from modelyard.sources.folders import rename_if_absent, scratch_scope, staging_folder
from modelyard.sources.tables import SCHEMAS

# By default, Spark silently ignores files that are over a week older than the newest file it has seen.
MAX_FILE_AGE = "1000000d"


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    """Read a directory of Parquet files as a stream, regardless of their modification times."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge=MAX_FILE_AGE, **rate_limit)
        .parquet(folder)
    )


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Call ``read_parquet_stream`` with the declared schema of ``table``."""
    return read_parquet_stream(spark, folder, SCHEMAS[table], files_per_batch)


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    trigger_interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that resumes from the checkpoint under ``output``.

    With a ``trigger_interval``, such as '1 minute', the query keeps running; otherwise it stops after
    processing the available data. Spark replays interrupted batches, so ``process_batch`` must be
    idempotent. Its scratch data is deleted after each call.
    """

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_and_clean_up)
    writer = writer.option("checkpointLocation", f"{output}/progress")
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def write_idempotent(df: DataFrame, output: str, name: str) -> None:
    """Write to a staging directory and rename it to ``<output>/<name>``, so a replay adds no duplicates."""
    with staging_folder(df.sparkSession, output) as staged:
        df.write.parquet(staged)
        rename_if_absent(df.sparkSession, staged, f"{output}/{name}")

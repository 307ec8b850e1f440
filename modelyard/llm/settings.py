"""Temporary Spark session config overrides that apply while an operator runs and are restored afterwards."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from modelyard.sources.folders import scratch_table

# At Spark's default batch size, Arrow buffers for long texts use hundreds of megabytes of off-heap memory.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1_000_000


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings. On exit, even after an error, each is restored to its previous value or unset."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Use small Arrow batches for actions in this context, unless the session already configures a batch size."""
    return temporary_settings(
        spark,
        {} if _has_batch_size(spark) else {BATCH_BYTES_CONFIG_KEY: str(BATCH_BYTES)},
    )


def in_small_batches(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job that takes a session and returns a lazy DataFrame that sends text to Python workers.

    If the session already configures a batch size, the job runs unchanged. Otherwise the result is eagerly
    materialised to a scratch table using small Arrow batches.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        if _has_batch_size(spark):
            return job(spark, *args, **kwargs)
        with small_arrow_batches(spark):
            return scratch_table(job(spark, *args, **kwargs))

    return wrapper


def _has_batch_size(spark: SparkSession) -> bool:
    return spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is not None

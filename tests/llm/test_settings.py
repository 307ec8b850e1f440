"""Test that Arrow batch sizes are limited for long texts and the caller's session config is preserved."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lpad

from modelyard.llm import jobs
from modelyard.llm.settings import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    in_small_batches,
    temporary_settings,
)


@in_small_batches
def batch_sizes(spark):
    def measure_batches(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(4000, numPartitions=4).select(
        lpad("id", 10_000, "x").alias("text")
    )
    return texts_df.mapInArrow(measure_batches, "size long")


def test_arrow_batch_size_is_limited_for_long_texts(spark):
    session = spark.newSession()
    sizes_df = batch_sizes(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None
    assert max(size for (size,) in sizes_df.collect()) < 1.1 * BATCH_BYTES


def test_custom_batch_size_is_respected_without_writing_scratch_files(
    spark, scratch_files
):
    session = spark.newSession()
    files_before = scratch_files()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, 2 * BATCH_BYTES)
    assert (
        1.9 * BATCH_BYTES
        < max(size for (size,) in batch_sizes(session).collect())
        < 2.1 * BATCH_BYTES
    )
    assert (
        session.conf.get(BATCH_BYTES_CONFIG_KEY) == str(2 * BATCH_BYTES)
        and not scratch_files() - files_before
    )


def test_settings_are_restored_after_exception(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    overrides = {BATCH_BYTES_CONFIG_KEY: "1000", "spark.sql.shuffle.partitions": "7"}
    with pytest.raises(LookupError), temporary_settings(session, overrides):
        assert session.conf.getAll == original_conf | overrides
        raise LookupError
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize(
    "job", [jobs.quality_scores, jobs.token_round_trip, jobs.toxicity_scores]
)
def test_scoring_jobs_preserve_session_config(spark, tiny_dir, job):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert (
        job(session, tiny_dir).count()
        == session.read.parquet(f"{tiny_dir}/documents.parquet").count()
    )
    assert session.conf.getAll == original_conf

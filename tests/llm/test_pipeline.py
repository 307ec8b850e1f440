"""End-to-end tests for the corpus pipeline, using per-stage test cases mixed with edge cases, and empty input."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from modelyard.sources.folders import OUTPUT_DIR_KEY, store_table
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, documents, generate_text
from tests.llm.test_packing import assert_packed


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_each_stage_affects_only_its_target_rows(request, session, sample_dir, output):
    spark = request.getfixturevalue(session)
    # The insults and the password are synthetic test data.
    toxic_row = (20, generate_text(20, 30) + " You stupid, worthless idiot.")
    secret_row = (21, "é password=hunter2hunter2 é")
    duplicates = [(22, generate_text(22, 90).upper()), (23, generate_text(22, 90))]
    near_duplicate = (24, generate_text(22, 90) + " indeed")
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, toxic_row, secret_row, *duplicates, near_duplicate]
    ).withColumn("n_chars", length("text"))
    distinct_rows = [row for row in dict.fromkeys(EDGE_CASE_ROWS) if row[1] is not None]
    expected_by_stage = [
        [*EDGE_CASE_ROWS, secret_row, *duplicates, near_duplicate],
        [*distinct_rows, secret_row, duplicates[1], near_duplicate],
        [*distinct_rows, secret_row, duplicates[1]],
        [*distinct_rows, (21, "é password=[REDACTED] é"), duplicates[1]],
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        output_df = store_table(stage(spark, docs_df, sample_dir), f"{output}/{name}")
        assert output_df.dtypes == docs_df.dtypes and sort_rows(
            output_df.select("doc_id", "text")
        ) == sort_rows(expected)
        docs_df = output_df
    assert not docs_df.filter(
        "n_chars != length(text) or row != 'row' or _metadata != '_metadata'"
    ).count()
    assert_packed(
        corpus_pipeline.pack(spark, docs_df, sample_dir), expected_by_stage[-1], 1024
    )


def test_empty_corpus_runs_all_stages_and_leaves_only_stage_outputs(
    spark, tmp_path, scratch_files
):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    session = spark.newSession()
    session.conf.set(OUTPUT_DIR_KEY, str(tmp_path))
    files_before = scratch_files()
    conf_before = session.conf.getAll
    assert corpus_pipeline.run(session, str(tmp_path)).count() == 0
    assert not scratch_files() - files_before and session.conf.getAll == conf_before
    assert {path.name for path in tmp_path.glob("corpus-*/*")} == dict(
        corpus_pipeline.STAGES
    ).keys()

"""Tests for streaming exact deduplication, covering restarts, hash collisions and edge cases."""

from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import length, unhex

from modelyard.llm import exact_dedup
from modelyard.llm.exact_dedup import Deduplicator
from modelyard.llm.jobs import exact_duplicates
from modelyard.llm.sql import EXACT_DUPLICATES_SQL
from tests.helpers import assert_matches_sql, backdate_files
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, documents

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    sorted_groups = [
        sorted(ids, key=lambda doc_id: doc_id or 0, reverse=True)
        for ids in groups.values()
    ]
    return [
        (doc_id, ids[0], len(ids), i == 0)
        for ids in sorted_groups
        for i, doc_id in enumerate(ids)
    ]


def collect_dedup_groups(deduplicator):
    return sort_rows(
        deduplicator.groups().select("doc_id", "keep_id", "group_size", "kept")
    )


def test_recovers_state_after_crash_and_ingests_backdated_files(
    spark, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "in box")
    state_dir = str(tmp_path / "state")
    original_provider = spark.conf.get(STATE_STORE_PROVIDER_KEY)
    late_rows = [
        (20, "ONE"),
        (21, EDGE_CASE_ROWS[3][1]),
        (22, EDGE_CASE_ROWS[3][1] + "x"),
        (23, "É"),
        (24, "é"),
    ]
    documents(spark, EDGE_CASE_ROWS).write.parquet(input_dir)
    assert collect_dedup_groups(
        Deduplicator(spark, input_dir, state_dir).catch_up()
    ) == sort_rows(reference_exact_dedup(EDGE_CASE_ROWS))

    def process_batch_then_crash(
        deduplicator, batch_df, batch_id, process_batch=Deduplicator._settle
    ):
        process_batch(deduplicator, batch_df, batch_id)
        raise RuntimeError("made-up crash")

    documents(spark, late_rows).write.mode("append").parquet(input_dir)
    backdate_files(input_dir)
    monkeypatch.setattr(exact_dedup, "FILES_PER_FETCH", 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Deduplicator, "_settle", process_batch_then_crash)
        Deduplicator(spark, input_dir, state_dir).catch_up()
    resumed = Deduplicator(spark, input_dir, state_dir).catch_up()
    assert collect_dedup_groups(resumed) == sort_rows(
        reference_exact_dedup(EDGE_CASE_ROWS + late_rows)
    )
    assert resumed.ledger().filter("doc_id = 20").first().first_id == 9
    assert (
        list(tmp_path.glob("state/matching/**/*.changelog"))
        and spark.conf.get(STATE_STORE_PROVIDER_KEY) == original_provider
    )


def test_hash_collisions_do_not_drop_distinct_texts(spark, tmp_path):
    rows = list(enumerate(["aa", "bb", "AA", "bb", "cc", "ddd", "BB"], 1))
    documents(spark, rows).repartition(2).write.parquet(str(tmp_path / "in"))

    def hash_by_length(text):
        return unhex(F.hex(length(text)))

    deduplicator = Deduplicator(
        spark, str(tmp_path / "in"), str(tmp_path / "state"), digest=hash_by_length
    )
    assert collect_dedup_groups(deduplicator.catch_up(files_per_batch=1)) == sort_rows(
        reference_exact_dedup(rows)
    )


def test_deduplicates_skewed_group_without_broadcast(shuffling_spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, "the same" if n % 3 == 0 else f"text {n // 2}") for n in range(100, 400)],
    ]
    documents(shuffling_spark, rows).write.parquet(str(tmp_path / "in"))
    deduplicator = Deduplicator(
        shuffling_spark, str(tmp_path / "in"), str(tmp_path / "state")
    )
    assert collect_dedup_groups(deduplicator.catch_up()) == sort_rows(
        reference_exact_dedup(rows)
    )


def test_empty_input_directory_returns_no_groups(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert (
        collect_dedup_groups(
            Deduplicator(
                spark, str(tmp_path / "in"), str(tmp_path / "state")
            ).catch_up()
        )
        == []
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        exact_duplicates(spark, sample_dir), EXACT_DUPLICATES_SQL, sample_dir
    )

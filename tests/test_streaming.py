"""Test that streaming jobs match batch results, even when a processed micro-batch is replayed after a crash."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from modelyard.plans.campaigns.examples import user_profiles
from modelyard.plans.campaigns.sql import REQUESTED_LISTS_SQL
from modelyard.plans.recommenders.sql import MERGED_SCORES_SQL
from modelyard.sources.tables import read_table
from modelyard.streaming import requests, scores
from modelyard.streaming.batches import for_each_batch, read_table_stream
from modelyard.streaming.ledger import CommitLog
from tests.helpers import assert_matches_sql, backdate_files, to_sorted_tuples


@pytest.fixture
def run_with_a_crash(spark, odd_dir, output, monkeypatch):
    """Return a function that streams a table in three micro-batches with an injected failure.

    The first run fails just before Spark commits its first batch to the checkpoint. The last file arrives
    after a second restart, with its modification time backdated by a year.
    """

    def failing_for_each_batch(stream_df, batch_handler, *args):
        def process_then_fail(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise RuntimeError("planned crash")

        return for_each_batch(stream_df, process_then_fail, *args)

    def run(table_name, module, start_query):
        read_table(spark, odd_dir, table_name).repartition(3).write.parquet(
            f"{output}/arrivals"
        )
        late_file = max(Path(output, "arrivals").glob("part-*"))
        withheld_file = late_file.rename(Path(output, late_file.name))
        stream_df = read_table_stream(
            spark, f"{output}/arrivals", table_name, files_per_batch=1
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="planned crash"
        ):
            patch.setattr(module, "for_each_batch", failing_for_each_batch)
            start_query(stream_df).awaitTermination()
        resumed_query = start_query(stream_df)
        resumed_query.awaitTermination()
        assert [progress.batchId for progress in resumed_query.recentProgress] == [0, 1]
        withheld_file.rename(late_file)
        backdate_files(late_file.parent)
        start_query(stream_df).awaitTermination()
        assert not list(Path(output).rglob("_staging-*"))

    return run


def test_requested_lists_are_delivered_exactly_once(
    spark, odd_dir, output, run_with_a_crash
):
    def start_query(stream_df):
        return requests.serve_requests(
            stream_df, lambda session: user_profiles(session, odd_dir), output
        )

    assert requests.read_deliveries(spark, output).count() == 0
    run_with_a_crash("audience_requests", requests, start_query)
    assert_matches_sql(
        requests.read_deliveries(spark, output), REQUESTED_LISTS_SQL, odd_dir
    )
    receipts = requests.read_receipts(spark, output).collect()
    requests_df = read_table(spark, odd_dir, "audience_requests").distinct()
    assert sorted(row.request_id for row in receipts) == sorted(
        row.request_id for row in requests_df.collect()
    )
    rejected_df = requests.read_rejections(spark, output).select("request_id", "reason")
    assert (
        dict(rejected_df.collect())
        == {row.request_id: row.reason for row in receipts if row.reason}
        != {}
    )
    partition_dirs = sorted(path.name for path in Path(output).rglob("request_id=*"))
    assert partition_dirs == sorted(
        f"request_id={row.request_id}" for row in receipts if row.people
    )
    largest_receipt = max(receipts, key=lambda row: row.people)
    assert (
        requests.read_deliveries(spark, output, [largest_receipt.request_id]).count()
        == largest_receipt.people
    )


def test_commit_log_commits_atomically_and_compacts_parts(spark, output):
    def make_writer(*keys):
        return lambda directory: spark.createDataFrame(
            [(key,) for key in keys], "key bigint"
        )

    def write_then_fail(directory):
        spark.range(1).write.parquet(f"{directory}/half")
        raise RuntimeError("planned crash")

    stale_log = CommitLog.open(spark, output, "key bigint")
    with pytest.raises(RuntimeError, match="planned crash"):
        stale_log.commit(write_then_fail)
    assert not list(Path(output).rglob("half"))
    for keys in [(1, 5), (2,), (9,), (7,)]:
        CommitLog.open(spark, output, "key bigint").commit(
            make_writer(*keys), max_parts=2
        )
    # Like a job killed before committing, the stale writer leaves an orphaned directory that no manifest references.
    with pytest.raises(FileExistsError):
        stale_log.commit(make_writer(3))
    commit_log = CommitLog.open(spark, output, "key bigint")
    assert (commit_log.commits, len(commit_log.parts)) == (4, 2)
    assert [key for key, _ in to_sorted_tuples(commit_log.entries(), "key")] == [
        1,
        2,
        5,
        7,
        9,
    ]
    assert to_sorted_tuples(
        commit_log.unseen(spark.range(2, 7).toDF("key")), "key"
    ) == [(3,), (4,), (6,)]


def test_streaming_upserts_match_batch_merge(spark, odd_dir, output, run_with_a_crash):
    score_table = scores.ScoreTable(spark, f"{output}/scores", max_changes=1)
    score_table.upsert(read_table(spark, odd_dir, "purchase_scores"))
    run_with_a_crash(
        "register_scores",
        scores,
        lambda stream_df: scores.upsert_sign_ups(stream_df, score_table, output),
    )
    assert len(list(Path(score_table.folder).glob("*-snapshot"))) == 3
    assert_matches_sql(score_table.read(), MERGED_SCORES_SQL, odd_dir)

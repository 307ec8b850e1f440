"""Stream processing of mailing list requests."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, count, lit, regexp_extract
from pyspark.sql.streaming import StreamingQuery

from modelyard.operators.ordering import top_n_per_key
from modelyard.plans.campaigns.audiences import (
    AudienceScorer,
    process_audience_requests,
    make_rule_scorer,
)
from modelyard.sources.folders import materialise
from modelyard.sources.tables import CATEGORIES, SCHEMAS
from modelyard.streaming.batches import for_each_batch
from modelyard.streaming.ledger import CommitLog

RECEIPT_SCHEMA = "request_id bigint, people bigint, reason string"
LIST_SCHEMA = (
    "row_id bigint, member_id bigint, list_rank bigint, full_name string, email string, "
    "interested_product string, open_prob double"
)


def serve_requests(
    requests_df: DataFrame,
    load_profiles: Callable[[SparkSession], DataFrame],
    output: str,
    trigger_interval: str | None = None,
    scorer: AudienceScorer = make_rule_scorer(),
    categories: Sequence[str] = CATEGORIES,
) -> StreamingQuery:
    """Process each ``request_id`` exactly once, even if late or duplicated, and record a receipt for it.

    Each batch writes ``lists/request_id=<id>`` and the ``rejected`` requests to its own directory, and
    commits them atomically with their receipts. Requests that already have a receipt are skipped. The
    profiles, and any models used by ``make_model_scorer``, are reloaded for every batch with new requests.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        commit_log = CommitLog.open(spark, output, RECEIPT_SCHEMA)
        deduped_df = top_n_per_key(
            batch_df, ["request_id"], batch_df.columns, 1, "copy_no"
        ).drop("copy_no")
        pending_df = materialise(commit_log.unseen(materialise(deduped_df)))

        def write_results(folder: str) -> DataFrame:
            lists_df = process_audience_requests(
                pending_df, load_profiles(spark), folder, scorer, categories
            )
            sizes_df = lists_df.groupBy("request_id").agg(count("*").alias("people"))
            rejections_df = spark.read.schema("request_id bigint, reason string").json(
                f"{folder}/rejected"
            )
            receipts_df = (
                pending_df.select("request_id")
                .join(sizes_df, "request_id", "left")
                .fillna({"people": 0})
            )
            return receipts_df.join(rejections_df, "request_id", "left")

        if not pending_df.isEmpty():
            commit_log.commit(write_results)

    return for_each_batch(requests_df, process_batch, output, trigger_interval)


def read_receipts(spark: SparkSession, output: str) -> DataFrame:
    """Return each request's list size (``people``), rejection ``reason``, if any, and output ``folder``."""
    return CommitLog.open(spark, output, RECEIPT_SCHEMA).entries()


def read_deliveries(
    spark: SparkSession, output: str, request_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read the mailing lists delivered so far. If ``request_ids`` is given, scan only those partitions."""
    receipts_df = read_receipts(spark, output).filter(col("people") > 0)
    subpath = lit("lists")
    if request_ids is not None:
        receipts_df = receipts_df.filter(col("request_id").isin(list(request_ids)))
        subpath = concat(lit("lists/request_id="), "request_id")
    lists_df = _read_committed_rows(receipts_df, output, subpath, LIST_SCHEMA)
    request_id = regexp_extract("path", r"request_id=(-?\d+)/[^/]+$", 1).try_cast(
        "long"
    )
    return lists_df.select(request_id.alias("request_id"), "*").drop("path")


def read_rejections(spark: SparkSession, output: str) -> DataFrame:
    """Read all requests rejected so far, each with its ``reason``."""
    receipts_df = read_receipts(spark, output)
    schema = f"{SCHEMAS['audience_requests']}, reason string"
    return _read_committed_rows(
        receipts_df.dropna(subset="reason"), output, lit("rejected"), schema
    ).drop("path")


def _read_committed_rows(
    receipts_df: DataFrame, output: str, subpath: Column, schema: str
) -> DataFrame:
    """Read the JSON rows under ``subpath`` in each receipt's directory, adding the source file ``path``."""
    spark = receipts_df.sparkSession
    folders = (
        receipts_df.select(concat_ws("/", lit(output), "folder", subpath))
        .distinct()
        .collect()
    )
    if not folders:
        return spark.createDataFrame([], f"{schema}, path string")
    df = spark.read.schema(schema).json(
        [folder for (folder,) in folders], recursiveFileLookup=True
    )
    return df.withColumn("path", col("_metadata.file_path"))

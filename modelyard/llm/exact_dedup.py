"""Exact deduplication of an append-only folder of documents, using stateful streaming.

One query hashes each incoming document. A second keeps one RocksDB state entry per digest, with no TTL: the
id and locator (file and row) of the first document seen with that digest. Text is never stored in the state.
When a document matches an entry, both texts are fetched by locator and compared in full, so even a hash
collision cannot drop a distinct text. Results are written idempotently to a ledger, one row per document
regardless of batch retries. Tasks run only built-in functions.
"""

import posixpath
import re
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)

from modelyard.llm.expressions import lower_ascii
from modelyard.llm.settings import temporary_settings
from modelyard.operators.sieve import bloom_filter_join
from modelyard.operators.skew import lookup_join, salted_join
from modelyard.operators.unions import union_by_name
from modelyard.sources.folders import (
    exists,
    materialise,
    scratch_path,
    scratch_table,
    store_table,
)
from modelyard.streaming.batches import (
    for_each_batch,
    read_parquet_stream,
    write_idempotent,
)

STATE_STORE_CONFIG = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.boundedMemoryUsage": "true",
    "rocksdb.allowFAllocate": "false",
    "rocksdb.trackTotalNumberOfRows": "false",
    "unloadOnCommit": "true",
}

LOCATOR_TYPE = "struct<file: string, row: long>"
DOCUMENT_SCHEMA = "doc_id long, text string"
ARRIVAL_SCHEMA = f"doc_id long, locator {LOCATOR_TYPE}, digest binary, batch_no long"
LEDGER_SCHEMA = f"doc_id long, locator {LOCATOR_TYPE}, digest binary, first_id long, first {LOCATOR_TYPE}, collision string"

FILES_PER_FETCH = 5_000


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of a text as 32 bytes."""
    return unhex(sha2(content, 256))


def _locator(df: DataFrame) -> Column:
    metadata = df.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    ).alias("locator")


@dataclass(frozen=True)
class Deduplicator:
    """Deduplicates the Parquet files in ``inbox``, storing its state and ledger in ``folder``.

    Files may be added to ``inbox`` at any time, but must not be modified or removed. Texts are duplicates if
    they are identical after ``normalise``, and null is treated as empty. Texts are never truncated. Every row
    is a separate document, even if its id is null or repeated. Other columns are ignored.
    """

    spark: SparkSession
    inbox: str
    folder: str
    normalise: Callable[[Column], Column] = lower_ascii
    digest: Callable[[Column], Column] = sha256

    def catch_up(self, files_per_batch: int = 10_000) -> "Deduplicator":
        """Process all new files, resuming from the checkpoint of the last call or crash, and then return."""
        docs_df = read_parquet_stream(
            self.spark, _to_literal_glob(self.inbox), DOCUMENT_SCHEMA, files_per_batch
        )
        digests_df = docs_df.select(
            "doc_id", _locator(docs_df), self.digest(self._content()).alias("digest")
        )
        for_each_batch(
            digests_df, self._note_arrivals, f"{self.folder}/digesting"
        ).awaitTermination()
        if exists(self.spark, f"{self.folder}/arrivals"):
            stream_df = self._arrivals_and_entries()
            with _use_rocksdb_state_store(self.spark):
                query = for_each_batch(
                    stream_df, self._settle, f"{self.folder}/matching", mode="update"
                )
            query.awaitTermination()
        return self

    def ledger(self) -> DataFrame:
        """Return one row per processed document, with its digest's state entry in ``first_id`` and ``first``.

        ``collision`` holds the document's content if it differs from that first document, and is otherwise null.
        """
        if not exists(self.spark, f"{self.folder}/ledger"):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(
            f"{self.folder}/ledger/batch-*"
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator`` per document.

        Each duplicate group keeps exactly one row: the one with the largest id, where null sorts lowest and
        ties go to the largest locator. The result is empty if there are no documents.
        """
        ledger_df = self.ledger().withColumn("group", struct("first", "collision"))
        row_key = struct("doc_id", "locator")
        groups_df = ledger_df.groupBy("group").agg(
            F.max(row_key).alias("keeper"), count("*").alias("size")
        )
        duplicate_groups_df = materialise(groups_df.filter(col("size") > 1))
        canonical_key = coalesce("keeper", row_key)
        return lookup_join(
            ledger_df, duplicate_groups_df, ["group"], ["locator"], "left"
        ).select(
            "doc_id",
            canonical_key["doc_id"].alias("keep_id"),
            coalesce("size", lit(1)).alias("group_size"),
            (canonical_key["locator"] == col("locator")).alias("kept"),
            "digest",
            "locator",
        )

    def _content(self) -> Column:
        return self.normalise(coalesce("text", lit("")))

    def _note_arrivals(self, batch: DataFrame, batch_id: int) -> None:
        arrivals_df = batch.withColumn("batch_no", lit(batch_id).cast("long"))
        write_idempotent(arrivals_df, self.folder, f"arrivals/batch-{batch_id}")

    def _arrivals_and_entries(self) -> DataFrame:
        """Return the stream of new documents, unioned with the state ``entry`` for each of their digests."""
        arrivals_df = read_parquet_stream(
            self.spark,
            f"{self.folder}/arrivals/batch-*",
            ARRIVAL_SCHEMA,
            files_per_batch=None,
        )
        state_df = arrivals_df.groupBy("digest").agg(
            F.min(struct("batch_no", "locator", "doc_id")).alias("entry"),
            count("*").alias("seen"),
        )
        return arrivals_df.drop("batch_no").unionByName(
            state_df, allowMissingColumns=True
        )

    def _settle(self, batch: DataFrame, batch_id: int) -> None:
        """Check a micro-batch's digest matches for hash collisions and write its ledger rows."""
        batch = scratch_table(batch)
        entries_df = batch.filter(col("seen") > 1).select("digest", "entry")
        arrivals_df = batch.filter(col("entry").isNull()).select(
            "doc_id", "locator", "digest"
        )
        has_entry = col("entry").isNotNull()
        joined_df = lookup_join(
            arrivals_df, entries_df, ["digest"], ["locator"], "left"
        ).select(
            "doc_id",
            "locator",
            "digest",
            when(has_entry, col("entry.doc_id"))
            .otherwise(col("doc_id"))
            .alias("first_id"),
            coalesce("entry.locator", "locator").alias("first"),
        )
        matches_df = materialise(
            joined_df.filter(col("locator") != col("first")).select("locator", "first")
        )
        ledger_df = joined_df.join(self._collisions(matches_df), "locator", "left")
        write_idempotent(ledger_df, self.folder, f"ledger/batch-{batch_id}")

    def _collisions(self, matches_df: DataFrame) -> DataFrame:
        """Return the locator and content of each digest match whose text differs from the first document's."""
        contents_df = self._fetch(
            matches_df.select(explode(array("locator", "first")).alias("locator"))
        )
        match_contents_df = matches_df.join(
            contents_df.toDF("locator", "collision"), "locator", "left"
        )
        first_contents_df = contents_df.toDF("first", "held")
        pairs_df = salted_join(
            match_contents_df,
            first_contents_df,
            ["first"],
            ["locator"],
            "left",
            keys_from=matches_df,
        )
        missing_file_error = raise_error(
            lit(f"a file has left {self.inbox}, so a hit cannot be checked")
        )
        is_collision = coalesce(col("collision") != col("held"), missing_file_error)
        return pairs_df.filter(is_collision).select("locator", "collision")

    def _fetch(self, locators_df: DataFrame) -> DataFrame:
        """Return the normalised content at each locator, reading only the referenced files, in batches."""
        distinct_locators_df = materialise(locators_df.distinct())
        docs_df = distinct_locators_df.sparkSession.read.schema(
            DOCUMENT_SCHEMA
        ).parquet(_to_literal_glob(self.inbox))

        def read_contents(paths: list[str]) -> DataFrame:
            texts_df = docs_df.filter(col("_metadata.file_path").isin(paths)).select(
                _locator(docs_df), "text"
            )
            batch_locators_df = distinct_locators_df.filter(
                col("locator.file").isin(paths)
            )
            matched_df = bloom_filter_join(
                texts_df, batch_locators_df, ["locator"], "left_semi"
            )
            return scratch_table(
                matched_df.select("locator", self._content().alias("content"))
            )

        file_paths = (
            row.file
            for row in distinct_locators_df.select("locator.file").distinct().collect()
        )
        return union_by_name(
            [
                read_contents(list(chunk))
                for chunk in batched(file_paths, FILES_PER_FETCH)
            ]
            or [read_contents([])]
        )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return the rows that ``Deduplicator.groups`` marks as kept, with all their columns.

    The input is first written to the shared folder, because a locator must point to a file.
    """
    folder = scratch_path(docs_df.sparkSession, "deduplication")
    stored_df = store_table(docs_df, f"{folder}/inbox")
    groups_df = (
        Deduplicator(docs_df.sparkSession, f"{folder}/inbox", folder)
        .catch_up()
        .groups()
    )
    duplicates_df = materialise(groups_df.filter(~col("kept")).select("locator"))
    packed_df = stored_df.select(_locator(stored_df), struct("*").alias("row"))
    return bloom_filter_join(packed_df, duplicates_df, ["locator"], "left_anti").select(
        "row.*"
    )


def _to_literal_glob(path: str) -> str:
    """Return a glob matching only this path. A streaming source accepts a single file only as a glob."""
    parent, name = posixpath.split(
        re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path.rstrip("/"))
    )
    return posixpath.join(parent, f"{{{name}}}")


def _use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use the RocksDB state store for queries started in this context. Restore the session config on exit."""
    settings = {
        f"spark.sql.streaming.stateStore.{name}": value
        for name, value in STATE_STORE_CONFIG.items()
    }
    return temporary_settings(spark, settings)

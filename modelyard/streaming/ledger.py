"""A commit log of the keys a stream has processed, with one entry per key and one manifest per commit.

Each batch writes its output and log entries to a new directory, then commits a small manifest that lists
the log's current parts. The batch is not visible until that manifest exists. Replayed batches and redelivered
keys are detected by their entries. No directories are renamed, so this works on object stores as well as HDFS.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from modelyard.operators.skew import broadcast_if_small
from modelyard.sources.folders import exists, read_bytes, tentative_folder, write_bytes

MAX_PARTS = 50
MAX_COMMITS = 2**32
MAX_MANIFEST_BYTES = 1 << 20


def _get_manifest_name(version: int) -> str:
    return f"commit-{version:010d}.json"


@dataclass(frozen=True)
class CommitLog:
    """A snapshot of the log in ``output`` after ``commits`` commits. The key is the first ``schema`` column.

    Only one writer may commit at a time. If another has committed since this snapshot was opened, the
    commit fails and leaves the log unchanged.
    """

    spark: SparkSession
    output: str
    schema: str
    commits: int
    parts: Sequence[str]

    @classmethod
    def open(cls, spark: SparkSession, output: str, schema: str) -> Self:
        """Open the latest snapshot, finding its manifest by binary search to avoid a directory listing."""

        def get_manifest_path(version: int) -> str:
            return f"{output}/manifests/{_get_manifest_name(version)}"

        commits = bisect_left(
            range(MAX_COMMITS),
            True,
            key=lambda i: not exists(spark, get_manifest_path(i)),
        )
        parts = (
            json.loads(
                read_bytes(spark, get_manifest_path(commits - 1), MAX_MANIFEST_BYTES)
            )
            if commits
            else []
        )
        return cls(spark, output, schema, commits, parts)

    def entries(self) -> DataFrame:
        """Return one row per key, with the ``folder`` its batch wrote to, relative to ``output``."""
        schema = f"{self.schema}, folder string"
        if not self.parts:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.output}/{part}" for part in self.parts)
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the log. ``df`` should already be materialised.

        Parts are sorted by key, so only the range between the minimum and maximum key of ``df`` is read.
        The log is shuffled only if the input keys are too large to broadcast.
        """
        entries_df = self.entries()
        key = entries_df.columns[0]
        in_range_df = entries_df.filter(
            col(key).between(*df.agg(F.min(key), F.max(key)).first())
        )
        return df.join(
            in_range_df.join(broadcast_if_small(df.select(key)), key, "left_semi"),
            key,
            "left_anti",
        )

    def commit(
        self, write_batch: Callable[[str], DataFrame], max_parts: int = MAX_PARTS
    ) -> None:
        """Atomically commit the output that ``write_batch`` writes to a new directory and the entries it returns.

        Once the log has ``max_parts`` parts, they are compacted into one. Superseded parts are no longer
        read; they and any directories orphaned by killed jobs are left to the storage retention policy.
        """
        with tentative_folder(
            self.spark, f"{self.output}/batches", f"{self.commits:010d}"
        ) as folder:
            relative_dir = folder.removeprefix(f"{self.output}/")
            entries_df, active_parts = write_batch(folder).withColumn(
                "folder", lit(relative_dir)
            ), list(self.parts)
            key = entries_df.columns[0]
            if len(active_parts) >= max_parts:
                entries_df, active_parts = (
                    self.entries().unionByName(entries_df).repartitionByRange(key),
                    [],
                )
            entries_df.sortWithinPartitions(key).write.parquet(f"{folder}/entries")
        manifest = json.dumps([*active_parts, f"{relative_dir}/entries"]).encode()
        write_bytes(
            self.spark,
            f"{self.output}/manifests",
            _get_manifest_name(self.commits),
            manifest,
        )

"""A Merkle tree fixity audit that locates differences between replicas of a web archive.

Each replica's records are the leaves of a tree. A file's inner nodes cover byte offset ranges rather than
record counts, so corruption that merges or splits records leaves all other branches unchanged. Files are
bucketed by the hash of their name (the ``shelf`` column) under a single root. Every node has bounded
fan-out. The audit compares the roots and descends only where hashes differ. Nodes also count the unreadable
byte ranges in their subtree, so the audit also finds corruption that all replicas share.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    lit,
    lower,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from modelyard.functions.numeric import integer_divide
from modelyard.llm.warc import read_records
from modelyard.operators.skew import BROADCAST_ROWS
from modelyard.sources.folders import (
    materialise,
    read_settings,
    scratch_path,
    store_table,
    write_settings,
)

# Key columns that identify a node, from the root's children down to the leaves.
MERKLE_PATH_COLUMNS = ("shelf", "file", "section", "span", "offset")


def _node_hash(prefix: bytes, *parts: Column) -> Column:
    return sha2(concat(lit(prefix), concat_ws(" ", *parts).cast("binary")), 256).alias(
        "hash"
    )


@dataclass(frozen=True)
class MerkleTrees:
    """One Merkle tree per replica. ``levels[n]`` holds the nodes keyed by ``MERKLE_PATH_COLUMNS[:n]``."""

    replicas: Sequence[str]
    levels: Sequence[DataFrame]

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        replicas: Mapping[str, str],
        folder: str,
        span_bytes: int = 1 << 16,
        spans_per_section: int = 128,
        num_buckets: int = 1024,
    ) -> "MerkleTrees":
        """Hash each archive in ``replicas`` (name to path) and write the trees to a new ``folder``."""
        offset = col("offset")
        leaves_df = read_records(spark, replicas).select(
            "*",
            pmod(xxhash64("file"), lit(num_buckets)).alias("shelf"),
            integer_divide(offset, span_bytes * spans_per_section).alias("section"),
            integer_divide(offset, span_bytes).alias("span"),
            (~col("intact")).cast("long").alias("faults"),
            _node_hash(b"\0", offset, col("length"), F.hex("digest"), col("file")),
        )
        levels = [store_table(leaves_df, f"{folder}/level-{len(MERKLE_PATH_COLUMNS)}")]
        for depth in reversed(range(len(MERKLE_PATH_COLUMNS))):
            child_hashes = sort_array(
                collect_list(struct(MERKLE_PATH_COLUMNS[depth], "hash"))
            )["hash"]
            aggregations = [
                _node_hash(b"\1", child_hashes),
                F.sum("faults").alias("faults"),
            ]
            nodes_df = (
                levels[0]
                .groupBy("replica", *MERKLE_PATH_COLUMNS[:depth])
                .agg(*aggregations)
            )
            levels.insert(0, store_table(nodes_df, f"{folder}/level-{depth}"))
        write_settings(spark, folder, {"replicas": sorted(replicas)})
        return cls(sorted(replicas), levels)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MerkleTrees":
        """Load the trees written by ``build``."""
        levels = [
            spark.read.parquet(f"{folder}/level-{depth}")
            for depth in range(len(MERKLE_PATH_COLUMNS) + 1)
        ]
        return cls(read_settings(spark, folder)["replicas"], levels)

    def roots(self) -> dict[str, str | None]:
        """Return each replica's root hash, or None for a replica with no files."""
        return dict.fromkeys(self.replicas) | dict(
            self.levels[0].select("replica", "hash").collect()
        )

    def mismatches(self) -> list[DataFrame]:
        """Return, per level from the root down, the nodes that differ, are missing from a replica or are corrupt.

        Only the children of such nodes are compared. The list is empty if the roots match and have no faults.
        """
        mismatch_dfs: list[DataFrame] = []
        for depth, nodes_df in enumerate(self.levels):
            if depth > 1:
                nodes_df = nodes_df.join(
                    mismatch_dfs[-1],
                    list(MERKLE_PATH_COLUMNS[: depth - 1]),
                    "left_semi",
                )
            differs = (F.min("hash") != F.max("hash")) | count("*").between(
                1, len(self.replicas) - 1
            )
            compared_df = nodes_df.groupBy(*MERKLE_PATH_COLUMNS[:depth]).agg(
                (differs | (F.max("faults") > 0)).alias("differs")
            )
            mismatch_df = materialise(compared_df.filter("differs"))
            if not (mismatch_count := mismatch_df.count()):
                break
            mismatch_dfs.append(
                broadcast(mismatch_df)
                if mismatch_count <= BROADCAST_ROWS
                else mismatch_df
            )
        return mismatch_dfs

    def findings(self) -> DataFrame:
        """Return one row per version of a byte range that is corrupt or missing from some replica.

        Besides ``file``, ``offset``, ``length``, ``sha256``, ``record_id`` and ``url``, the arrays ``held_by``
        and ``lacking`` list the replicas with and without that version. ``verdict`` is 'damaged' for bytes
        that are not a valid record, 'outvoted' for a valid record in fewer than half of the replicas, and
        'sound' for one that can be used to repair the others. In a tie, both versions are 'sound'. Records
        that have moved are reported at both offsets.
        """
        leaves_df = self.levels[-1]
        mismatch_dfs = self.mismatches()
        flagged_df = (
            leaves_df.join(mismatch_dfs[-1], list(MERKLE_PATH_COLUMNS), "left_semi")
            if mismatch_dfs
            else leaves_df.limit(0)
        )
        record_columns = [
            "file",
            "offset",
            "length",
            lower(F.hex("digest")).alias("sha256"),
            "record_id",
            "url",
        ]
        present_in = sort_array(collect_list("replica")).alias("held_by")
        verdict = (
            when(~col("intact"), "damaged")
            .when(2 * size("held_by") < len(self.replicas), "outvoted")
            .otherwise("sound")
        )
        missing_from = array_except(
            lit(list(self.replicas)).cast("array<string>"), "held_by"
        )
        versions_df = flagged_df.groupBy(*record_columns, "intact").agg(present_in)
        return versions_df.withColumns(
            {"lacking": missing_from, "verdict": verdict}
        ).drop("intact")


def audit_replicas(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Return the ``findings`` for ``replicas`` (name to path). Identical intact or empty replicas yield no rows."""
    return MerkleTrees.build(
        spark, replicas, scratch_path(spark, "merkle-trees")
    ).findings()

"""Streaming upserts of sign-up scores into the merged score table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from modelyard.operators.score_tables import merge_scores
from modelyard.sources.folders import list_names, rename_if_absent, staging_folder
from modelyard.sources.tables import ALL_PRODUCTS
from modelyard.streaming.batches import for_each_batch

SCORE_SCHEMA = ", ".join(
    ["email string", *(f"{name} double" for name in (*ALL_PRODUCTS, "recency"))]
)
SNAPSHOT, CHANGES = "snapshot", "changes"


@dataclass(frozen=True)
class ScoreTable:
    """A merge-on-read table keyed by email, stored as a snapshot plus subsequent change batches.

    An upsert writes only its own batch, so its cost does not grow with the table. Once ``max_changes``
    batches have accumulated, they are compacted into a new snapshot. Directories older than the latest
    snapshot are no longer read and are left to the storage retention policy.
    """

    spark: SparkSession
    folder: str
    max_changes: int = 50

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        parts = self._current_parts()
        if not parts:
            return self.spark.createDataFrame([], SCORE_SCHEMA)
        parts_df = self.spark.read.schema(SCORE_SCHEMA).parquet(
            *(f"{self.folder}/{part}" for part in parts)
        )
        return merge_scores([parts_df], ALL_PRODUCTS) if len(parts) > 1 else parts_df

    def upsert(self, rows: DataFrame) -> None:
        """Insert new emails, and keep the maximum scores and minimum recency for existing ones.

        The upsert is idempotent, so replaying a batch is safe.
        """
        parts = self._current_parts()
        current_df = self.read()
        part_type = CHANGES if 0 < len(parts) <= self.max_changes else SNAPSHOT
        version = int(parts[-1].split("-")[1]) + 1 if parts else 0
        merged_df = merge_scores(
            [current_df if part_type == SNAPSHOT else current_df.limit(0), rows],
            ALL_PRODUCTS,
        )
        with staging_folder(self.spark, self.folder) as staged:
            merged_df.write.parquet(staged)
            if not rename_if_absent(
                self.spark, staged, f"{self.folder}/step-{version:010d}-{part_type}"
            ):
                raise RuntimeError(f"another job is writing to {self.folder}")

    def _current_parts(self) -> list[str]:
        parts = list_names(self.spark, self.folder, "step-")
        return parts[
            max(
                (index for index, part in enumerate(parts) if part.endswith(SNAPSHOT)),
                default=0,
            ) :
        ]


def upsert_sign_ups(
    sign_ups_df: DataFrame,
    table: ScoreTable,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of sign-up scores into the table."""
    return for_each_batch(
        sign_ups_df,
        lambda batch_df, _: table.upsert(batch_df),
        output,
        trigger_interval,
    )

"""Embedding storage in size-bounded shards, each with its own index and searched in blocks of queries."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from modelyard.functions.arrays import indices
from modelyard.functions.batches import flatten_values, list_lengths
from modelyard.functions.numeric import integer_divide
from modelyard.operators.ordering import SortOrder, top_n_per_key, with_position
from modelyard.operators.skew import apply_in_slices, apply_per_block
from modelyard.sources.folders import read_settings, write_settings

QUERIES_PER_BLOCK = 16_384


def to_padded_matrix(vectors: pa.ChunkedArray, width: int = 1) -> np.ndarray:
    """Stack vectors as the rows of a matrix with at least ``width`` columns, zero-padding shorter vectors."""
    lengths = list_lengths(vectors)
    values = flatten_values(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


@dataclass(frozen=True)
class Shards:
    """Sharded vectors. ``rows`` has ``vec_id``, ``vector``, the index columns and a ``shard`` id below ``count``."""

    rows: DataFrame
    count: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        order: SortOrder,
        rows_per_shard: int,
        index_fn: Callable[[pa.Table], dict[str, pa.Array]],
        index_schema: str,
        folder: str,
    ) -> "Shards":
        """Split the sorted rows into equal-sized shards, add the ``index_fn`` columns to each, and write them.

        Shard boundaries can split a large label or duplicate group, and do not depend on the cluster. Rows
        with a null id are dropped, and the rest are deduplicated by id, keeping the first in sort order.
        """
        deduplicated_df = top_n_per_key(
            df.dropna(subset="vec_id"), ["vec_id"], df.columns, 1, "turn"
        )
        ranked_df = with_position(deduplicated_df.drop("turn"), order)
        num_shards = max(math.ceil(ranked_df.count() / rows_per_shard), 1)
        block_id = integer_divide(
            col("position") * num_shards, col("group_size")
        ).alias("block")

        def add_index(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id").rename_columns({"block": "shard"})
            return pa.table(
                dict(zip(shard.column_names, shard.columns)) | index_fn(shard)
            )

        schema = f"{df.schema.toNullable().toDDL()}, shard int, {index_schema}"
        indexed_df = apply_per_block(
            ranked_df.select(*df.columns, block_id), num_shards, add_index, schema
        )
        indexed_df.write.parquet(f"{folder}/shards")
        write_settings(df.sparkSession, folder, {"schema": schema, "count": num_shards})
        return cls.load(df.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Shards":
        """Load shards written by ``build``."""
        settings = read_settings(spark, folder)
        return cls(
            spark.read.schema(settings["schema"]).parquet(f"{folder}/shards"),
            settings["count"],
        )

    def to_every_shard(self, queries: DataFrame) -> DataFrame:
        """Fan out the queries to one row per query and ``shard``."""
        return queries.withColumn("shard", explode(indices(self.count)))

    def search(
        self,
        shard_queries: DataFrame,
        search_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``search_fn`` with each block of queries (``query_id``, ``shard``) and its shard, sorted by id."""

        def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
            return (
                search_fn(query_block, shard.sort_by("vec_id"))
                if len(query_block) and len(shard)
                else pa.table({})
            )

        return apply_in_slices(
            shard_queries,
            self.rows,
            ["shard"],
            ["query_id"],
            QUERIES_PER_BLOCK,
            search_shard,
            schema,
        )

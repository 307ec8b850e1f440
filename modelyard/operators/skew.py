"""Join and partitioning utilities that keep tasks balanced under data skew."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from modelyard.functions.arrays import indices
from modelyard.functions.parcels import PACKED_BLOCK_SCHEMA, pack_batches, unpack_blocks
from modelyard.sources.folders import materialise

BROADCAST_ROWS = 500_000
SLICES_PER_TASK = 8
MAX_TASKS_PER_CORE = 16

ROWS_PER_SALT = 50_000
SAMPLES_PER_SALT = 100
MAX_SALTS_PER_PARTITION = 4
MAX_HOT_KEYS = 10_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Count a narrow table and add a broadcast hint if it is within the row limit; otherwise joins shuffle it."""
    limit = BROADCAST_ROWS if max_rows is None else max_rows
    return broadcast(df) if df.count() <= limit else df


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    keys_from: DataFrame | None = None,
    spread_lookup_by: Sequence[str] = (),
) -> DataFrame:
    """Run an inner or left equi-join, salting hot keys to distribute them across tasks.

    A hot key gets about one salt per ``rows_per_salt`` rows. Its rows are assigned a salt by hashing
    ``salt_by``, and its ``lookup`` rows are replicated for every salt. If ``spread_lookup_by`` is set, hot
    keys in ``lookup`` are salted in the same way. The result is the same as an unsalted join.

    Detecting hot keys requires a scan of the key columns of ``rows``, or of a cheaper ``keys_from``.
    """
    hot_in_rows = _hot_keys(
        (rows if keys_from is None else keys_from).select(*on), rows_per_salt
    )
    hot_in_lookup = (
        _hot_keys(lookup.select(*on), rows_per_salt) if spread_lookup_by else None
    )
    join_keys = list(on)
    if hot_in_rows is not None:
        rows, lookup = _add_salt(rows, lookup, hot_in_rows, on, salt_by, "_salt")
        join_keys.append("_salt")
    if hot_in_lookup is None:
        return rows.join(lookup, join_keys, how).drop("_salt")
    lookup, rows = _add_salt(lookup, rows, hot_in_lookup, on, spread_lookup_by, "_copy")
    joined = rows.join(
        lookup.withColumn("_found", lit(True)), [*join_keys, "_copy"], how
    )
    # A hot lookup key always matches under some salt, so drop the replicas that found no match.
    return joined.filter(col("_found") | (col("_copy") == 0)).drop(
        "_salt", "_copy", "_found"
    )


def salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], salt_by: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides and the join keys of a ``salted_join``, for callers that build the join themselves."""
    hot_keys = _hot_keys(rows.select(*on), ROWS_PER_SALT)
    if hot_keys is None:
        return rows, lookup, list(on)
    return *_add_salt(rows, lookup, hot_keys, on, salt_by, "_salt"), [*on, "_salt"]


def _add_salt(
    skewed: DataFrame,
    replicated: DataFrame,
    hot_keys: DataFrame,
    on: Sequence[str],
    by: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column to both sides of a join. Salts start at 1 for hot keys and are 0 for other keys.

    Null keys never match, so they are salted with the raw hash to spread them across partitions.
    """
    row_hash = xxhash64(*by)
    num_salts = col("_salts")
    has_null = array_contains(array(*map(isnull, on)), True)
    row_salt = when(has_null, row_hash).otherwise(
        coalesce(pmod(row_hash, num_salts) + 1, lit(0))
    )
    all_salts = coalesce(sequence(lit(1), num_salts), array(lit(0)))
    return (
        skewed.join(hot_keys, list(on), "left")
        .withColumn(salt_col, row_salt)
        .drop("_salts"),
        replicated.join(hot_keys, list(on), "left")
        .withColumn(salt_col, explode(all_salts))
        .drop("_salts"),
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a narrow, materialised lookup table, broadcasting it if small and salting the join otherwise."""
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, salt_by, how)


def _hot_keys(keys: DataFrame, rows_per_salt: int) -> DataFrame | None:
    """Return a broadcast table of hot keys and their ``_salts``, estimated from a sample, or None if empty."""
    spark = keys.sparkSession
    fraction = min(SAMPLES_PER_SALT / rows_per_salt, 1.0)
    counts = keys.sample(fraction, seed=0).groupBy(*keys.columns).count()
    hot_keys = (
        counts.filter(col("count") > rows_per_salt * fraction)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    max_salts = MAX_SALTS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    num_salts = least(ceil(col("count") / (rows_per_salt * fraction)), lit(max_salts))
    collected = hot_keys.select(*keys.columns, num_salts.alias("_salts")).toArrow()
    return broadcast(spark.createDataFrame(collected)) if len(collected) else None


def apply_in_slices(
    rows: DataFrame,
    shared: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    rows_per_slice: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    slices_per_task: int = SLICES_PER_TASK,
) -> DataFrame:
    """Call ``func(rows, shared rows)`` for each ``on`` group, in slices of about ``rows_per_slice`` rows.

    Each group of ``rows`` is split into slices according to its size, and the group's ``shared`` rows, such
    as its model parameters, are replicated to every slice. The caller must keep the shared rows bounded.
    """
    slice_counts = materialise(
        rows.groupBy(*on).agg(ceil(count("*") / rows_per_slice).alias("_slices"))
    )
    num_groups, num_slices = slice_counts.agg(count("*"), F.sum("_slices")).first()
    if num_groups <= BROADCAST_ROWS:
        slice_counts = broadcast(slice_counts)
    sliced = rows.join(slice_counts, list(on)).withColumn(
        "_slice", pmod(xxhash64(*salt_by), "_slices")
    )
    replicated = shared.join(slice_counts, list(on)).withColumn(
        "_slice", explode(indices(col("_slices")))
    )
    num_tasks = estimate_task_count(rows, num_slices or 0, slices_per_task)

    def group_by_slice(df: DataFrame) -> GroupedData:
        # toDF assigns new attribute IDs, avoiding self-join ambiguity when both sides share a source table.
        renamed = df.toDF(*df.columns).drop("_slices")
        return renamed.repartition(num_tasks, *on, "_slice").groupBy(*on, "_slice")

    return (
        group_by_slice(sliced)
        .cogroup(group_by_slice(replicated))
        .applyInArrow(
            lambda slice_table, shared_table: func(slice_table, shared_table), schema
        )
    )


def apply_per_block(
    rows: DataFrame,
    num_blocks: int,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    packed: bool = False,
) -> DataFrame:
    """Call ``func`` on each zero-based ``block`` of rows, distributing the blocks evenly across tasks.

    If ``packed`` is set, rows are shuffled as compressed batches and reach ``func`` without the ``block`` column.
    """
    if packed:
        return apply_to_packed_blocks(
            rows.mapInArrow(pack_batches, PACKED_BLOCK_SCHEMA), num_blocks, func, schema
        )
    with_block_id = rows.withColumn("block", col("block").cast("int"))
    grouped = with_block_id.repartitionById(
        estimate_task_count(rows, num_blocks), "block"
    ).groupBy("block")
    return grouped.applyInArrow(lambda block: func(block), schema)


def apply_to_packed_blocks(
    packed_df: DataFrame,
    num_blocks: int,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Run ``apply_per_block`` on rows that are already packed into compressed batches."""
    return apply_per_block(
        packed_df, num_blocks, lambda block: func(unpack_blocks(block)), schema
    )


def get_core_count(rows: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's Spark session."""
    return rows.sparkSession.sparkContext.defaultParallelism


def estimate_task_count(
    rows: DataFrame, num_items: int, items_per_task: int = 1
) -> int:
    """Choose a task count for ``num_items`` work items that uses all cores without creating too many tasks.

    Adaptive query execution sizes partitions by bytes, which is a poor proxy for CPU-bound work.
    """
    cores = get_core_count(rows)
    return max(
        min(num_items, 2 * cores),
        min(num_items // items_per_task, MAX_TASKS_PER_CORE * cores),
        1,
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than there are cores. Larger inputs are not shuffled."""
    cores = get_core_count(df)
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df

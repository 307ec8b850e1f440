"""Row numbering, running totals and top-N queries that avoid processing a whole table or group in one task.

Rows are range-partitioned on the full sort key, so a large group or a frequently repeated score is spread
across many sorted runs. The runs are checkpointed to keep their boundaries stable. A summary with one row per
run and group then provides each run's starting offset.

``order`` must break any ties that matter to the caller.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from modelyard.functions.numeric import score_sort_key
from modelyard.operators.skew import broadcast_if_small
from modelyard.sources.folders import materialise

SortOrder = Sequence[Column | str]


def null_safe_key(by: Sequence[str]) -> Column:
    """Combine the grouping columns into a single null-safe join key."""
    return struct(*by) if by else lit(0)


def _build_sorted_runs(df: DataFrame, order: SortOrder, by: Sequence[str]) -> DataFrame:
    runs = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    helper_cols = {
        "_group": null_safe_key(by),
        "_run": spark_partition_id(),
        "_seat": monotonically_increasing_id(),
    }
    return materialise(runs.withColumns(helper_cols))


def _join_summary(runs: DataFrame, summary: DataFrame, by: Sequence[str]) -> DataFrame:
    # Without grouping columns the summary has one row per partition, so it is always safe to broadcast.
    hinted_summary = (
        broadcast_if_small(materialise(summary)) if by else broadcast(summary)
    )
    return runs.join(hinted_summary, ["_group", "_run"])


def with_position(df: DataFrame, order: SortOrder, by: Sequence[str] = ()) -> DataFrame:
    """Add each row's zero-based ``position`` within its ``by`` group, along with the ``group_size``."""
    runs = _build_sorted_runs(df, order, by)
    group_window = Window.partitionBy("_group")
    summary = (
        runs.groupBy("_group", "_run")
        .agg(F.count("*").alias("_rows"), F.min("_seat").alias("_first"))
        .select(
            "_group",
            "_run",
            (
                F.sum("_rows").over(group_window.orderBy("_run"))
                - col("_rows")
                - col("_first")
            ).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    position = (col("_seat") + col("_shift")).alias("position")
    return _join_summary(runs, summary, by).select(*df.columns, position, "group_size")


def with_running_totals(
    df: DataFrame,
    order: SortOrder,
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive cumulative sum ``running_<name>`` and a group total ``total_<name>`` per amount."""
    runs = _build_sorted_runs(df, order, by)
    group_window = Window.partitionBy("_group")
    summary = (
        runs.groupBy("_group", "_run")
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            "_group",
            "_run",
            *[
                (F.sum(name).over(group_window.orderBy("_run")) - col(name)).alias(
                    f"_{name}"
                )
                for name in amounts
            ],
            *[
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in amounts
            ],
        )
    )
    running_window = (
        Window.partitionBy("_group", "_run")
        .orderBy("_seat")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = [
        (col(f"_{name}") + F.sum(amount).over(running_window)).alias(f"running_{name}")
        for name, amount in amounts.items()
    ]
    total_cols = [f"total_{name}" for name in amounts]
    return _join_summary(runs, summary, by).select(
        *df.columns, *running_cols, *total_cols
    )


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: SortOrder, count: int, rank_col: str
) -> DataFrame:
    """Return the first ``count`` rows for each key, with a one-based row number in ``rank_col``.

    For a ``count`` of up to 1,000, Spark applies the limit to each input partition before the shuffle, so
    hot keys are cheap.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= count)


def order_by_score_desc(score_col: str, tie_break_col: str) -> list[Column]:
    """Build a sort order: score descending, compared to nine decimals, then ``tie_break_col`` ascending."""
    return [score_sort_key(score_col).desc(), col(tie_break_col)]

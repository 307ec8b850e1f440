"""Cross-validation splitters. Each adds a zero-based ``fold`` column.

``key`` uniquely identifies a row and defines the row order. Null is treated as a regular group or class.
"""

import itertools
import logging
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    create_map,
    desc,
    explode,
    get,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
)

from modelyard.functions.numeric import sum_columns, percent, integer_divide
from modelyard.operators.ordering import (
    null_safe_key,
    with_position,
    with_running_totals,
)
from modelyard.operators.skew import (
    apply_per_block,
    broadcast_if_small,
    get_core_count,
    salted_join,
)
from modelyard.operators.unions import union_by_name
from modelyard.sources.folders import materialise, scratch_table

log = logging.getLogger(__name__)

GROUPS_PER_PAGE = 200_000
MAX_CLASSES = 10_000
IMBALANCE_TOLERANCE = 1e-9

PAGE_SCHEMA = "page long, folds array<int>, held array<long>"
ROUND_ROBIN_SCHEMA = pa.schema(
    {
        "size": pa.int64(),
        "first": pa.int64(),
        "last": pa.int64(),
        "turns": pa.list_(pa.int32()),
    }
)


def kfold(rows: DataFrame, key: str, folds: int = 5) -> DataFrame:
    """Split rows into contiguous folds. The first ``n mod folds`` folds get one extra row."""
    position = col("position")
    row_count = col("group_size")
    base_size = integer_divide(row_count, folds)
    num_large_folds = row_count % folds
    large_fold_index = integer_divide(position, base_size + 1)
    small_fold_index = integer_divide(
        position - num_large_folds, greatest(base_size, lit(1))
    )
    fold = when(large_fold_index < num_large_folds, large_fold_index).otherwise(
        small_fold_index
    )
    return with_position(rows, [key]).select(
        *rows.columns, fold.cast("int").alias("fold")
    )


def stratified_kfold(
    rows: DataFrame, key: str, label: str, folds: int = 5
) -> DataFrame:
    """Split rows into unshuffled folds that preserve the class proportions.

    Each fold's quota for a class comes from a round-robin allocation of all rows, with classes ordered by
    first appearance. The rows of each class then fill those quotas in row order.
    """
    ranked = with_position(rows, [key], by=[label])
    first_rows = ranked.filter(col("position") == 0).select(key, label, "group_size")
    class_offsets = with_running_totals(
        first_rows, [key], {"rows": col("group_size")}
    ).select(
        null_safe_key([label]).alias("_class"),
        (col("running_rows") - col("group_size")).alias("_dealt_before"),
    )

    def fold_quota(fold: int) -> Column:
        offset = pmod(fold - col("_dealt_before"), lit(folds))
        return integer_divide(col("group_size") - offset + folds - 1, folds)

    boundaries = itertools.accumulate(fold_quota(fold) for fold in range(folds))
    fold = sum_columns(
        (col("position") >= boundary).cast("int") for boundary in boundaries
    )
    joined = ranked.withColumn("_class", null_safe_key([label])).join(
        broadcast_if_small(class_offsets), "_class"
    )
    return joined.select(*rows.columns, fold.alias("fold"))


def group_kfold(rows: DataFrame, key: str, group: str, folds: int = 5) -> DataFrame:
    """Greedily assign each group to the fold with the fewest rows, largest first with ties by group key.

    Groups of equal size follow a round-robin order determined by the fold sizes, so only the distinct
    group sizes are collected to the driver. A table of n rows has at most sqrt(2n) of them.
    """
    groups = with_position(
        rows.groupBy(group).agg(F.count("*").alias("size")), [desc("size"), group]
    )
    size_histogram = sorted(groups.groupBy("size").count().collect(), reverse=True)
    schedule = pa.Table.from_pylist(
        list(plan_round_robin(size_histogram, folds)), ROUND_ROBIN_SCHEMA
    )
    schedule_df = rows.sparkSession.createDataFrame(schedule)
    cycle_index = ((col("position") - col("first")) % F.size("turns")).cast("int")
    assignments = (
        groups.join(broadcast_if_small(schedule_df), "size")
        .filter(col("position").between(col("first"), col("last")))
        .select(
            null_safe_key([group]).alias("_group"),
            get("turns", cycle_index).alias("fold"),
        )
    )
    return _attach_folds(rows, assignments, key, group)


def stratified_group_kfold(
    rows: DataFrame,
    key: str,
    group: str,
    label: str,
    folds: int = 5,
    groups_per_page: int = GROUPS_PER_PAGE,
) -> DataFrame:
    """Greedily assign each group to the fold that minimises class imbalance, most skewed group first.

    Imbalance is the standard deviation of a class's share across folds, averaged over classes. Each
    assignment depends on all earlier ones, so pages of groups are processed speculatively in parallel from
    estimated starting counts, and a page is accepted only once its estimate is confirmed. The result is
    identical to a sequential pass over the groups, and only one row per page is collected to the driver.
    """
    counts = materialise(rows.groupBy(group, label).count())
    class_totals = counts.groupBy(label).sum("count").limit(MAX_CLASSES + 1).toArrow()
    if len(class_totals) > MAX_CLASSES:
        raise ValueError(
            f"{label} has more than {MAX_CLASSES} values; bin it into classes first"
        )
    if not len(class_totals):
        return rows.withColumn("fold", lit(0))
    count = col("count").cast("decimal(15, 0)")
    # An exact multiple of the variance of a group's class counts. A single class is padded with an empty one.
    scaled_variance = max(len(class_totals), 2) * F.sum(count * count) - F.sum(
        count
    ) * F.sum(count)
    class_counts = sort_array(collect_list(struct(label, "count")))
    group_stats = counts.groupBy(group).agg(
        class_counts.alias("counts"), scaled_variance.alias("spread")
    )
    ranked_groups = with_position(group_stats, [desc("spread"), group])
    ranked_groups = scratch_table(
        ranked_groups.withColumn(
            "page", integer_divide(col("position"), groups_per_page)
        )
    )
    class_sizes = dict(zip(*class_totals.to_pydict().values()))
    page_folds = _assign_page_folds(
        ranked_groups,
        math.ceil(ranked_groups.count() / groups_per_page),
        class_sizes,
        folds,
    )
    exploded = page_folds.select("page", posexplode("folds").alias("seat", "fold"))
    position_folds = exploded.select(
        (col("page") * groups_per_page + col("seat")).alias("position"), "fold"
    )
    assignments = ranked_groups.join(position_folds, "position").select(
        null_safe_key([group]).alias("_group"), "fold"
    )
    return _attach_folds(rows, assignments, key, group)


def fold_distribution(
    rows: DataFrame, column: str, folds: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` and ``share_percent`` of each ``column`` value in each fold's train/test split.

    ``side`` is 'test' for the fold itself and 'train' for all other rows.
    """
    fold_counts = array(*[count_if(col("fold") == fold) for fold in range(folds)])
    split_counts = create_map(
        lit("test"), col("tested"), lit("train"), col("overall") - col("tested")
    )
    counts = materialise(
        rows.groupBy(*by, column)
        .agg(fold_counts.alias("in_fold"), F.count("*").alias("overall"))
        .select(*by, column, "overall", posexplode("in_fold").alias("fold", "tested"))
        .select(*by, "fold", column, explode(split_counts).alias("side", "row_count"))
        .filter(col("row_count") > 0)
    )
    split_keys = [*by, "fold", "side"]
    totals = counts.groupBy(*split_keys).agg(F.sum("row_count").alias("side_rows"))
    share = percent(col("row_count"), col("side_rows")).alias("share_percent")
    return counts.join(totals, split_keys).select(
        *split_keys, column, "row_count", share
    )


def _attach_folds(
    rows: DataFrame, assignments: DataFrame, key: str, group: str
) -> DataFrame:
    keyed = rows.withColumn("_group", null_safe_key([group]))
    return salted_join(keyed, assignments, ["_group"], [key]).select(
        *rows.columns, "fold"
    )


def plan_round_robin(size_histogram: Iterable[Row], folds: int) -> Iterator[dict]:
    """Yield the greedy assignment schedule for (group size, group count) pairs, sorted largest size first.

    Folds within one group size of the smallest fold are filled round-robin until they catch up with the
    next fold. Each segment gives the fold order (``turns``) for the groups ranked ``first`` to ``last``.
    """
    loads, first_rank = [0] * folds, 0
    for size, remaining in size_histogram:
        while remaining:
            sorted_loads = sorted((load, fold) for fold, load in enumerate(loads))
            min_load, min_fold = sorted_loads[0]
            fold_order = [
                fold
                for load, fold in sorted_loads
                if (load, fold) < (min_load + size, min_fold)
            ]
            num_assigned = remaining
            if len(fold_order) < folds:
                num_rounds = max(
                    1, (sorted_loads[len(fold_order)][0] - min_load - 1) // size
                )
                num_assigned = min(remaining, num_rounds * len(fold_order))
            yield {
                "size": size,
                "first": first_rank,
                "last": first_rank + num_assigned - 1,
                "turns": fold_order,
            }
            for offset, fold in enumerate(fold_order):
                loads[fold] += size * len(range(offset, num_assigned, len(fold_order)))
            first_rank = first_rank + num_assigned
            remaining = remaining - num_assigned


def _assign_page_folds(
    ranked_groups: DataFrame, pages: int, class_sizes: dict, folds: int
) -> DataFrame:
    """Return one row per ``page`` with the ``folds`` assigned to its groups.

    A page's starting counts are first estimated by spreading all earlier rows evenly across the folds; later
    passes use the previous page's ending counts. The greedy rule keeps rebalancing the folds, so a slightly
    wrong start usually converges to the sequential result. In the worst case each pass confirms one page.
    """
    start_counts = _estimate_page_start_counts(ranked_groups, pages, class_sizes, folds)

    def assign_page(page: pa.Table) -> pa.Table:
        fold_counts = start_counts[page_index := page["page"][0].as_py()].copy()
        assignments = _assign_group_folds(
            page.sort_by("position")["counts"].to_pylist(), class_sizes, fold_counts
        )
        return pa.table(
            {
                "page": [page_index],
                "folds": [assignments],
                "held": [fold_counts.ravel()],
            }
        )

    confirmed, start = [], 0
    while start < pages:
        end = min(start + get_core_count(ranked_groups), pages)
        batch = ranked_groups.filter(col("page").between(start, end - 1)).withColumn(
            "block", col("page") - start
        )
        candidates = materialise(
            apply_per_block(batch, end - start, assign_page, PAGE_SCHEMA)
        )
        end_counts = np.array(
            [
                np.reshape(counts, (folds, -1))
                for _, counts in sorted(candidates.drop("folds").collect())
            ]
        )
        estimate_matches = (end_counts == start_counts[start + 1 : end + 1]).all(
            axis=(1, 2)
        )[:-1]
        start_counts[start + 1 : end + 1] = end_counts
        start += 1 + int(estimate_matches.cumprod().sum())
        confirmed.append(candidates.filter(col("page") < start))
        log.info("%d of %d pages of groups are placed", start, pages)
    return union_by_name(confirmed)


def _estimate_page_start_counts(
    ranked_groups: DataFrame, pages: int, class_sizes: dict, folds: int
) -> np.ndarray:
    """Estimate per-fold class counts before each page and after the last, assuming an even split."""
    class_indices = dict(zip(class_sizes, itertools.count()))
    page_counts = np.zeros((pages + 1, len(class_sizes)), int)
    if pages > 1:
        class_counts = ranked_groups.select(
            "page", inline("counts").alias("class", "rows")
        )
        totals = class_counts.groupBy("page", "class").sum("rows").toArrow()
        for page, label, row_count in zip(*totals.to_pydict().values()):
            page_counts[page + 1, class_indices[label]] = row_count
    return (page_counts.cumsum(axis=0)[:, None] + np.arange(folds)[::-1, None]) // folds


def _assign_group_folds(
    groups: list[list[dict]], class_sizes: dict, held: np.ndarray
) -> np.ndarray:
    """Assign a fold to each group from its class counts, batching consecutive groups with identical counts."""
    assignments = []
    for counts, run in itertools.groupby(groups):
        run_length = sum(1 for _ in run)
        fold_order, cycle_start = _assign_equal_group_folds(
            dict(map(dict.values, counts)), run_length, class_sizes, held
        )
        assignments += itertools.islice(
            itertools.chain(fold_order, itertools.cycle(fold_order[cycle_start:])),
            run_length,
        )
    return np.array(assignments, np.int32)


def _assign_equal_group_folds(
    own: dict, num_groups: int, class_sizes: dict, held: np.ndarray
) -> tuple[list[int], int]:
    """Assign folds to identical groups; return the initial assignments and the index where their cycle starts.

    An assignment depends only on the differences between folds, so once that state repeats, the
    assignments repeat too. ``held`` is updated in place for all ``num_groups`` groups.
    """
    fold_order, seen = [], {}
    while (
        len(fold_order) < num_groups
        and (state := (held - held[0]).tobytes()) not in seen
    ):
        seen[state] = len(fold_order)
        fold_order.append(_place_group(own, class_sizes, held))
    cycle = fold_order[seen[state] :]
    counts = np.array([own.get(label, 0) for label in class_sizes])
    for offset, fold in enumerate(cycle):
        held[fold] += counts * len(
            range(offset, num_groups - len(fold_order), len(cycle))
        )
    return fold_order, seen[state]


def _place_group(own: dict, class_sizes: dict, held: np.ndarray) -> int:
    """Choose a fold for a group and add its class counts (``own``) to the per-fold totals (``held``) in place."""
    counts = np.array([own.get(label, 0) for label in class_sizes])
    candidate_counts = held + np.eye(len(held))[:, :, None] * counts
    imbalance = (candidate_counts / list(class_sizes.values())).std(axis=1).mean(axis=1)
    tied_folds = np.flatnonzero(imbalance <= imbalance.min() + IMBALANCE_TOLERANCE)
    fold = tied_folds[held[tied_folds].sum(axis=1).argmin()]
    held[fold] += counts
    return int(fold)

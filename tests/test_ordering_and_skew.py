"""Test distributed ordering and salted joins on a skewed table where one hot key holds half the rows."""

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, spark_partition_id, when

from modelyard.operators.ordering import (
    top_n_per_key,
    with_position,
    with_running_totals,
)
from modelyard.operators.skew import apply_in_slices, broadcast_if_small, salted_join
from tests.helpers import get_physical_plan, to_sorted_tuples


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 2 == 0, 0).when(col("id") % 7 > 0, col("id") % 7)
    return spark.range(600).select(
        "id", key.alias("key"), (col("id") % 3).alias("score")
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_positions_and_running_totals_match_window_functions(skewed, by):
    order_by = [desc("score"), "id"]
    window = Window.partitionBy(*by)
    positions_df = skewed.select(
        "*", row_number().over(window.orderBy(*order_by)) - 1, count("*").over(window)
    )
    totals_df = skewed.select(
        "*", F.sum("id").over(window.orderBy(*order_by)), F.sum("id").over(window)
    )
    assert to_sorted_tuples(
        with_position(skewed, order_by, by), "id"
    ) == to_sorted_tuples(positions_df, "id")
    assert to_sorted_tuples(
        with_running_totals(skewed, order_by, {"ids": col("id")}, by), "id"
    ) == to_sorted_tuples(totals_df, "id")


def test_with_position_handles_empty_input(skewed):
    assert with_position(skewed.limit(0), ["id"], ["key"]).count() == 0


def test_top_n_applies_group_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_n_per_key(skewed, ["key"], ["id"], 2, "place"))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (99, "e")], "key long, tag string"
    )
    salted_df = salted_join(skewed, lookup_df, ["key"], ["id"], how, rows_per_salt=20)
    assert to_sorted_tuples(salted_df, "id", "tag") == to_sorted_tuples(
        skewed.join(lookup_df, "key", how), "id", "tag"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_two_sided_salted_join_matches_regular_join(spark, skewed, how):
    # Two tags map to at most two of the hot key's salts, so most of its replicated rows have no match.
    rows = [
        (key, number, number % 2) for key in (0, 3, None, 99) for number in range(90)
    ] + [(4, 0, 0)]
    lookup_df = spark.createDataFrame(rows, "key long, number long, tag long")
    salted_df = salted_join(
        skewed,
        lookup_df,
        ["key"],
        ["id"],
        how,
        rows_per_salt=20,
        spread_lookup_by=["tag"],
    )
    assert to_sorted_tuples(salted_df, "id", "number") == to_sorted_tuples(
        skewed.join(lookup_df, "key", how), "id", "number"
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(7).toDF("key").hint("merge")
    joined_df = salted_join(
        skewed, lookup_df, ["key"], ["id"], rows_per_salt=20
    ).withColumn("task", spark_partition_id())
    assert len({row.task for row in joined_df.collect() if row.key == 0}) > 1


def test_apply_in_slices_bounds_slice_size_and_replicates_shared_rows(spark, skewed):
    def count_rows(slice_table, shared_table):
        return pa.table({"rows": [len(slice_table)], "shared": [len(shared_table)]})

    keyed_df = skewed.dropna()
    shared_df = spark.range(14).select((col("id") % 7).alias("key"))
    sizes = apply_in_slices(
        keyed_df, shared_df, ["key"], ["id"], 50, count_rows, "rows long, shared long"
    ).collect()
    assert sum(size.rows for size in sizes) == keyed_df.count()
    assert max(size.rows for size in sizes) < 80
    assert {size.shared for size in sizes} == {2}


def test_broadcast_hint_is_skipped_above_row_limit(skewed):
    assert broadcast_if_small(skewed, max_rows=599) is skewed
    assert broadcast_if_small(skewed, max_rows=600) is not skewed

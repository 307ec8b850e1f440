"""Test the email open model from training to export, including evaluation and audience selection."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    spark_partition_id,
    when,
)
from modelyard.operators.audiences import (
    SMALL_AUDIENCE_LIMIT,
    interested_product,
    select_audience,
)
from modelyard.plans.campaigns import audiences
from modelyard.plans.campaigns.examples import (
    ProductCatalogue,
    build_profiles,
    user_profiles,
)
from modelyard.plans.campaigns.from_files import ExportPaths, build_audience_from_files
from modelyard.sources.folders import materialise
from modelyard.sources.tables import PURCHASE_PRODUCTS, read_table
from tests.helpers import records, to_sorted_tuples
from tests.test_sources import write_file_tree


def compute_roc_auc(rows: list[dict]) -> float:
    positive_scores, negative_scores = (
        np.array([row["open_prob"] for row in rows if row["opened"] == label])
        for label in (1, 0)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_audience_bounds_are_exclusive_and_applied_before_headcount_limit(spark):
    rows = [
        (1, 999.0, 51.0),
        (2, 1000.0, 90.0),
        (3, 10.0, 50.0),
        (4, None, 99.0),
        (5, float("-inf"), 99.0),
    ]
    customers_df = spark.createDataFrame(
        rows, "id int, recency double, open_prob double"
    )

    def collect_audience(method: str, **bounds) -> list[tuple]:
        return to_sorted_tuples(
            select_audience(customers_df, ["id"], method, **bounds).select(
                "id", "list_rank"
            ),
            "id",
        )

    assert (
        collect_audience("threshold")
        == collect_audience("headcount", headcount=1)
        == [(1, 1)]
    )
    assert (
        collect_audience("headcount")
        == collect_audience("headcount", headcount=SMALL_AUDIENCE_LIMIT + 1)
        == [(1, 1), (3, 2)]
    )
    with pytest.raises(ValueError, match="list method"):
        collect_audience("sample")


def test_interested_product_uses_custom_display_names(spark):
    scores_df = spark.createDataFrame(
        [(1, 2.0, 2.0), (2, 1.0, 3.0), (3, None, None)], "id int, a double, b double"
    )
    result_df = scores_df.select("id", interested_product(["a", "b"], {"a": "Atlas"}))
    assert to_sorted_tuples(result_df, "id") == [(1, "Atlas"), (2, None), (3, None)]


def test_exported_audience_is_ordered_by_rank(spark, tiny_dir, output):
    audience_df = audiences.build_rule_audience(
        user_profiles(spark, tiny_dir),
        "news",
        "threshold",
        output,
        "json",
        min_open_prob=20,
    )
    files = sorted(Path(output).glob("news_threshold/*.json"))
    exported_rows = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert exported_rows == [
        {name: row[name] for name in audiences.EXPORT_COLUMNS}
        for row in records(audience_df, "list_rank")
    ]


def test_invalid_requests_are_rejected_with_a_reason(spark, odd_dir, output):
    audiences_df = audiences.process_audience_requests(
        read_table(spark, odd_dir, "audience_requests"),
        user_profiles(spark, odd_dir),
        output,
    )
    fulfilled_ids = {row.request_id for row in audiences_df.collect()}
    rejected_rows = spark.read.json(f"{output}/rejected").collect()
    assert {
        partition_dir.name for partition_dir in Path(output).glob("lists/request_id=*")
    } == {f"request_id={request_id}" for request_id in fulfilled_ids}
    assert len({row.reason for row in rejected_rows}) == 5
    assert not fulfilled_ids & {row.request_id for row in rejected_rows}


def test_members_with_same_email_get_same_predicted_score(spark, output):
    scores = [
        ("a@shop.example", 5.0, 1.0),
        ("b@shop.example", 5.0, 2.0),
        ("c@shop.example", 1000.0, 5.0),
    ]
    predictions_df = spark.createDataFrame(
        scores, "email string, recency double, score double"
    )
    members_df = spark.createDataFrame(
        [
            (1, "A", "a@shop.example", 1),
            (2, "B", "b@shop.example", 1),
            (3, "C", "b@shop.example", 1),
            (4, "D", "b@shop.example", 0),
            (5, "E", "c@shop.example", 1),
        ],
        "member_id long, full_name string, email string, epaper int",
    )
    audience_df = audiences.build_predicted_audience(
        predictions_df.withColumns(dict.fromkeys(PURCHASE_PRODUCTS, col("score"))),
        members_df,
        "news",
        output,
    )
    assert to_sorted_tuples(
        audience_df.select("list_rank", "member_id", "open_prob"), "list_rank"
    ) == [(1, 2, 40.0), (2, 3, 40.0), (3, 1, 20.0)]


def test_skewed_email_join_key_is_split_across_partitions(spark):
    email_col = (
        when(col("id") % 3 == 0, "hot")
        .otherwise(col("id").cast("string"))
        .alias("email")
    )
    members_df = (
        spark.range(600_000)
        .select(col("id").alias("member_id"), email_col)
        .hint("merge")
    )
    members_df = members_df.withColumns({"full_name": lit("x"), "epaper": lit(1)})
    scores_df = spark.createDataFrame(
        [(1, "hot", 1.0), (2, "7", 1.0), (3, "nobody", 1.0)],
        "row_id long, email string, recency double",
    )
    profiles_df = build_profiles(
        scores_df, members_df, ProductCatalogue(())
    ).withColumn("task", spark_partition_id())
    stats_df = profiles_df.groupBy("row_id").agg(
        count("*"), F.sum("member_id"), count_distinct("task") > 1
    )
    assert to_sorted_tuples(stats_df, "row_id") == [
        (1, 200_000, sum(range(0, 600_000, 3)), True),
        (2, 1, 7, False),
        (3, 1, None, False),
    ]


def test_builds_audience_from_csv_exports_with_custom_products_and_names(
    spark, tmp_path, output
):
    # Synthetic customers: even-numbered ones like tea and open every email; the others do neither.
    def to_csv_bytes(header, rows):
        return "\n".join([header, *rows]).encode()

    score_lines = (f"{9 + 5 * n},{5 - n % 2 * 5},{n}@x,1" for n in range(200))
    member_lines = (f"{n}@x,{float(n > 1)},Name {n}" for n in range(200))
    files = {
        "scores.csv": to_csv_bytes("recency,tea,email,jam", score_lines),
        "members.csv": to_csv_bytes("email,epaper,full_name", member_lines),
    }
    for campaign in ("spring", "autumn"):
        for start, suffix in enumerate(["OPEN", "NOT_OPEN"]):
            send_lines = (f",{n}@x,," for n in range(start, 200, 2))
            files[f"mail/{campaign}_{suffix}.csv"] = to_csv_bytes("a,b,c,d", send_lines)
    root = write_file_tree(tmp_path / "in", files)
    export_paths = ExportPaths(
        f"{root}/mail", f"{root}/scores.csv", f"{root}/members.csv", line_breaks=False
    )
    scored_df = build_audience_from_files(
        spark, export_paths, ["tea", "jam"], {"tea": "Fine Tea"}, ["spring"], output
    )
    assert set(
        to_sorted_tuples(
            scored_df.select("email", "interested_product", "listed", "train_examples")
        )
    ) == {
        (f"{n}@x", None if n % 2 else "Fine Tea", n % 2 == 0, 200)
        for n in range(2, 199)
    }
    exported_rows = spark.read.csv(f"{output}/audience", header=True).collect()
    assert sorted(exported_rows) == sorted(
        (f"Name {n}", f"{n}@x", "Fine Tea") for n in range(2, 199, 2)
    )
    assert spark.read.parquet(f"{output}/lift_summary").first().sample_size == 200

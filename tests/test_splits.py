"""Test random holdout splits and greedy fold assignment."""

import logging
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit

from modelyard.operators import folds, splits
from modelyard.plans.dialogue.examples import qa_epoch_batches
from modelyard.plans.validation.splits import shuffle_rows, write_holdout
from modelyard.sources.tables import read_table
from tests.helpers import records, to_sorted_tuples


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 25), max_size=8),
    st.integers(1, 6),
)
def test_round_robin_plan_matches_greedy_assignment(size_histogram, fold_count):
    largest_first = sorted(size_histogram.items(), reverse=True)
    fold_sizes, expected = [0] * fold_count, []
    for size in (size for size, count in largest_first for _ in range(count)):
        expected.append(fold_sizes.index(min(fold_sizes)))
        fold_sizes[expected[-1]] += size
    assert expected == [
        segment["turns"][step % len(segment["turns"])]
        for segment in folds.plan_round_robin(largest_first, fold_count)
        for step in range(segment["last"] - segment["first"] + 1)
    ]


def test_stratified_group_kfold_matches_brute_force_across_pages(spark):
    rng = np.random.default_rng(4)
    groups = rng.geometric(0.15, 400)
    labels = rng.choice(3, 400, p=[0.6, 0.3, 0.1])
    group_counts = {
        group: np.bincount(labels[groups == group], minlength=3)
        for group in np.unique(groups)
    }
    fold_label_counts, expected = np.zeros((4, 3)), {}
    for group in sorted(
        group_counts, key=lambda group: -round(group_counts[group].std(), 9)
    ):
        candidates = [
            fold_label_counts + np.outer(np.arange(4) == fold, group_counts[group])
            for fold in range(4)
        ]
        imbalances = [
            round((candidate / np.bincount(labels)).std(axis=0).mean(), 10)
            for candidate in candidates
        ]
        expected[group] = min(
            range(4), key=lambda fold: (imbalances[fold], fold_label_counts[fold].sum())
        )
        fold_label_counts = candidates[expected[group]]
    df = spark.createDataFrame(
        list(zip(range(400), groups.tolist(), labels.tolist())),
        "id int, shop int, label int",
    )
    assigned_df = folds.stratified_group_kfold(
        df, "id", "shop", "label", folds=4, groups_per_page=10
    )
    assert [row[-1] for row in to_sorted_tuples(assigned_df, "id")] == [
        expected[group] for group in groups
    ]


def test_bulk_assignment_of_identical_groups_matches_sequential_assignment(
    spark, monkeypatch
):
    groups = [[0] * 9 + [1]] * 2 + [[0, 0, 0, 1]] * 403 + [[1]] * 301 + [[0, 1]] * 202
    class_sizes = Counter(label for labels in groups for label in labels)
    fold_label_counts = np.zeros((5, 2), np.int64)
    expected = [
        folds._place_group(Counter(labels), class_sizes, fold_label_counts)
        for labels in groups
    ]
    pairs = [(shop, label) for shop, labels in enumerate(groups) for label in labels]
    rows = [(row_id, *pair) for row_id, pair in enumerate(pairs)]
    df = spark.createDataFrame(rows, "id int, shop int, label int")
    assigned_df = folds.stratified_group_kfold(
        df, "id", "shop", "label", groups_per_page=500
    )
    assert to_sorted_tuples(
        assigned_df.select("shop", "fold").distinct(), "shop"
    ) == list(enumerate(expected))
    monkeypatch.setattr(folds, "_place_group", Mock(wraps=folds._place_group))
    page = [
        [{"label": label, "count": n} for label, n in Counter(labels).items()]
        for labels in groups
    ]
    assert (
        folds._assign_group_folds(
            page, class_sizes, np.zeros_like(fold_label_counts)
        ).tolist()
        == expected
    )
    assert folds._place_group.call_count < len(groups) / 10


def test_pages_of_alternating_groups_converge_in_few_passes(spark, caplog):
    groups = [[0, 0, 0, 1], [0, 1, 1, 1]] * 600
    class_sizes = Counter(label for labels in groups for label in labels)
    fold_label_counts = np.zeros((5, 2), np.int64)
    expected = [
        folds._place_group(Counter(labels), class_sizes, fold_label_counts)
        for labels in groups
    ]
    rows = [
        (4 * shop + i, shop, labels[i])
        for shop, labels in enumerate(groups)
        for i in range(4)
    ]
    df = spark.createDataFrame(rows, "id int, shop int, label int")
    with caplog.at_level(logging.INFO, "modelyard"):
        assigned_df = folds.stratified_group_kfold(
            df, "id", "shop", "label", groups_per_page=100
        )
    assert to_sorted_tuples(
        assigned_df.select("shop", "fold").distinct(), "shop"
    ) == list(enumerate(expected))
    assert [
        record.args[0] for record in caplog.records if record.name == folds.__name__
    ] == [4, 8, 12]


def test_single_class_groups_are_assigned_largest_first(spark):
    shops_df = spark.createDataFrame(list(enumerate("abbccc")), "id int, shop string")
    assigned_df = folds.stratified_group_kfold(
        shops_df.withColumn("label", lit(1)), "id", "shop", "label", folds=2
    )
    assert [row[-1] for row in to_sorted_tuples(assigned_df, "id")] == [
        1,
        1,
        1,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("rows", "expected"), [(7, [0, 0, 0, 1, 1, 2, 2]), (2, [0, 1]), (0, [])]
)
def test_kfold_assigns_remainder_to_first_folds(spark, rows, expected):
    assert [
        fold
        for _, fold in to_sorted_tuples(
            folds.kfold(spark.range(rows), "id", folds=3), "id"
        )
    ] == expected


@pytest.mark.parametrize("classes", [3, 40, splits.MAX_COLLECTED_CLASSES + 20])
def test_stratified_split_allocates_test_rows_proportionally(spark, classes):
    df = spark.range(203).withColumn(
        "label", least(col("id") % (classes + 47), lit(classes - 1))
    )
    split_rows = records(splits.stratified_split(df, ["id"], "label", 0.2))
    class_sizes = Counter(row["label"] for row in split_rows)
    quotas = Counter({label: 41 * size // 203 for label, size in class_sizes.items()})
    quotas.update(
        sorted(
            class_sizes, key=lambda label: (-(41 * class_sizes[label] % 203), label)
        )[: 41 - quotas.total()]
    )
    assert len(split_rows) == 203
    assert (
        Counter(row["label"] for row in split_rows if row["side"] == "test") == quotas
    )


def test_holdout_depends_on_seed_but_not_partitioning(spark, odd_dir, output):
    df = read_table(spark, odd_dir, "event_sequences")
    baseline, repartitioned, reseeded = (
        to_sorted_tuples(
            write_holdout(input_df, "sequence_id", "tag", f"{output}/{run}", seed=seed),
            "sequence_id",
        )
        for run, (input_df, seed) in enumerate(
            [(df, 1), (df.repartition(7), 1), (df, 2)]
        )
    )
    assert baseline == repartitioned != reseeded
    assert Counter(row[1:] for row in baseline) == Counter(row[1:] for row in reseeded)
    assert Counter(row[1:] for row in baseline) == {
        (row.tag, row.side): row["count"]
        for row in spark.read.parquet(f"{output}/0/class_counts").collect()
    }
    assert "tag" not in spark.read.parquet(f"{output}/0/features").columns


@pytest.mark.parametrize(("share", "hidden"), [(0, 0), (0.29, 29_000), (1, 100_000)])
def test_holdout_fraction_is_exact(spark, share, hidden):
    assert (
        splits.mark_holdout(spark.range(100_000), ["id"], share)
        .filter("hidden")
        .count()
        == hidden
    )


def test_holdout_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="does not identify"):
        splits.mark_holdout(spark.range(4).withColumn("key", lit(1)), ["key"], 0.5)


def test_shuffle_is_an_uncorrelated_permutation(spark, sample_dir):
    positions = [
        position
        for _, position in to_sorted_tuples(
            shuffle_rows(spark, sample_dir), "sequence_id"
        )
    ]
    assert sorted(positions) == list(range(len(positions)))
    assert (
        abs(np.corrcoef(positions, sorted(positions))[0, 1]) < 4 / len(positions) ** 0.5
    )


def test_epochs_use_same_batches_in_different_orders(spark, sample_dir):
    schedule = np.array(
        to_sorted_tuples(qa_epoch_batches(spark, sample_dir), "epoch_no", "batch_no")
    ).reshape(10, -1, 6)
    batches = schedule[:, :, 1:5]
    orders = schedule[:, :, 5]
    assert (batches == batches[0]).all()
    assert (batches[0, :-1, 1] == 32).all()
    assert (batches[0, 1:, 2] > batches[0, :-1, 3]).all()
    assert (np.sort(orders) == batches[0, :, 0]).all()
    assert len(np.unique(orders, axis=0)) == 10


def test_samples_respect_row_limit(spark):
    df = spark.range(5000).withColumn("label", (col("id") % 5 == 0).cast("int"))
    assert splits.bounded_sample(df, ["id"], 5000) is df
    assert splits.bounded_sample(df, ["id"], 70).count() == 70
    assert splits.bounded_sample(df.union(df), ["id"], 71).count() == 70
    class_counts_df = (
        splits.stratified_sample(df, ["id"], "label", 100).groupBy("label").count()
    )
    assert to_sorted_tuples(class_counts_df, "label") == [(0, 80), (1, 20)]

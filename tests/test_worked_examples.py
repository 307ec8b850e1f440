"""End-to-end job tests on small synthetic tables with hand-computed expected values."""

import math

import pytest
from pyspark.sql.types import StructType

from modelyard.plans.campaigns.examples import class_weights
from modelyard.plans.dialogue import outputs
from modelyard.plans.images import encoders
from modelyard.plans.validation.splits import stratified_kfold
from modelyard.sources.tables import SCHEMAS
from tests.helpers import assert_rows_close, to_sorted_tuples

FEATURE_MAP_COLUMNS = "subject_id layer height width channels activations"
LN2 = math.log(2)


@pytest.fixture
def write(spark, tmp_path):
    """Return a function that writes a Parquet table and returns the data directory. Omitted columns are null."""

    def write_table(table_name, columns, rows):
        schema = StructType.fromDDL(SCHEMAS[table_name])
        records = [dict(zip(columns.split(), row)) for row in rows]
        spark.createDataFrame(records, schema).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
        return str(tmp_path)

    return write_table


def test_token_metrics_by_batch_and_by_epoch(spark, write):
    uniform_logits = [7.0] * 4
    peaked_logits = [-1000.0, 1000.0, 1000.0, -1000.0]
    rows = [
        (1, 1, 1, 0, 1, uniform_logits),
        (1, 1, 1, 0, 1, uniform_logits),
        (1, 1, 1, 1, 1, peaked_logits),
        (1, 1, 1, 2, 0, uniform_logits),
        (2, 1, 2, 0, 2, peaked_logits),
        (3, 1, 3, 0, 4, uniform_logits),
        (1, 2, 1, 0, 1, [0.0, math.nan]),
    ]
    data_dir = write(
        "token_outputs", "example_id epoch_no batch_id pos target_token logits", rows
    )
    expected_batches = [
        (1, 1, 2, 1.5 * LN2, 0.5),
        (1, 2, 1, LN2, 0.0),
        (1, 3, 0, None, None),
        (2, 1, 0, None, None),
    ]
    assert_rows_close(
        to_sorted_tuples(
            outputs.token_batch_metrics(spark, data_dir), "epoch_no", "batch_id"
        ),
        expected_batches,
    )
    expected_epochs = [(1, 2, 1.25 * LN2, 0.25), (2, 0, None, None)]
    assert_rows_close(
        to_sorted_tuples(outputs.token_epoch_metrics(spark, data_dir), "epoch_no"),
        expected_epochs,
    )


def test_gram_matrices_and_style_scores(spark, write):
    layers = [f"style_{i}" for i in range(1, 6)]
    feature_maps = [(1, layer, 1, 2, 2, [1.0, 2.0, 3.0, 4.0]) for layer in layers]
    feature_maps += [(2, "style_1", 1, 1, 2, [3.0, 4.0])]
    feature_maps += [(2, layer, 2, 1, 2, [3.0, 4.0, 1.0, 2.0]) for layer in layers[1:]]
    feature_maps += [
        (1, "content", 1, 1, 2, [1.0, 5.0]),
        (3, "content", 1, 1, 2, [2.0, 2.0]),
    ]
    write("encoder_outputs", FEATURE_MAP_COLUMNS, feature_maps)
    renders = [(1, "render", 3, 2), (4, "render", 3, 2)]
    data_dir = write("images", "image_id folder content_id style_id", renders)
    gram_rows = to_sorted_tuples(
        encoders.gram_matrices(spark, data_dir), "layer", "subject_id"
    )
    assert gram_rows[:2] == [
        (1, "style_1", 2, [10, 14, 14, 20]),
        (2, "style_1", 2, [9, 12, 12, 16]),
    ]
    style_loss = (1 + 4 + 4 + 16) / (2 * 1 * 2 * 2) ** 2
    expected = [
        (1, [style_loss, 0.0, 0.0, 0.0, 0.0], style_loss, 5.0, 0.3 * style_loss + 5)
    ]
    assert_rows_close(
        to_sorted_tuples(encoders.style_content_score(spark, data_dir)), expected
    )


def test_adversarial_losses(spark, write):
    logits = {1: 0.0, 2: 1000.0, 3: -2000.0, 4: 5.0}
    write(
        "encoder_outputs",
        FEATURE_MAP_COLUMNS,
        [(image_id, "critic", 1, 1, 1, [logit]) for image_id, logit in logits.items()],
    )
    data_dir = write(
        "images",
        "image_id folder",
        [(1, "photo"), (2, "photo"), (3, "render"), (4, "style")],
    )
    assert_rows_close(
        to_sorted_tuples(encoders.adversarial_losses(spark, data_dir)),
        [(2, 1, (LN2 + 50) / 2, 100.0, 1900.0)],
    )


def test_greedy_decoding(spark, write):
    rows = [
        (1, "Hi!", "b c"),
        (2, "hi you", "b a"),
        (3, "HI", "z"),
        (4, "go", "x x x"),
        (5, "new", None),
    ]
    data_dir = write("qa_pairs", "pair_id question answer", rows)
    answers = to_sorted_tuples(outputs.qa_greedy_decode(spark, data_dir), "pair_id")
    expected_greetings = [(pair_id, "b a", 2, True) for pair_id in (1, 2, 3)]
    assert answers == [
        *expected_greetings,
        (4, " ".join("x" * 100), 100, False),
        (5, "", 0, False),
    ]


def test_stratified_folds(spark, write):
    # With rows grouped by class, class 9 occupies indices 0-6 and class 2 occupies 7-10 (folds 2, 3, 4 and 0).
    labels = [9, 2, 9, 9, 2, 9, 9, 2, 9, 2, 9]
    folds = to_sorted_tuples(
        stratified_kfold(
            spark, write("event_sequences", "sequence_id tag", enumerate(labels))
        )
    )
    assert [row[-1] for row in sorted(folds)] == [0, 0, 0, 1, 2, 1, 2, 3, 3, 4, 4]


def test_class_weights(spark, write):
    write(
        "purchase_scores",
        "row_id email recency",
        [(1, "a", 1.0), (2, "b", 2.0), (3, "c", math.nan)],
    )
    write("members", "member_id email", [(1, "a"), (2, "a")])
    sends = [
        (1, "2024x_OPEN.csv", "b"),
        (2, "2024x_OPEN.csv", "c"),
        (3, "2025x_OPEN.csv", "a"),
    ]
    sends += [(4, "2024x_NOT_OPEN.csv", "a"), (5, "2024y_NOT_OPEN.csv", "b")]
    weights_df = class_weights(
        spark, write("campaign_sends", "send_id file_name email", sends)
    )
    assert_rows_close(
        to_sorted_tuples(weights_df, "opened"), [(0, 3, 4 / 6, 1.0), (1, 1, 2.0, 3.0)]
    )

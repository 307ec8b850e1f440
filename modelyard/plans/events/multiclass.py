"""Multiclass classification of event sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col

from modelyard.functions.text import event_tokens
from modelyard.operators.metrics import classification_report
from modelyard.operators.sequence_classifier import MulticlassClassifier
from modelyard.operators.splits import stratified_split
from modelyard.operators.vocabulary import Vocabulary
from modelyard.plans.events.arrays import (
    SEQUENCE_LENGTH,
    learn_vocabulary,
    read_sequences,
    tagged,
)
from modelyard.plans.events.classifier import SPLIT_SEED, TEST_SHARE
from modelyard.sources.folders import materialise, new_output_folder


def train_multiclass(
    sequences: DataFrame,
    label_col: str,
    num_classes: int,
    output: str,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Train a classifier on a stratified 80/20 split of the sequences labelled 0 to ``num_classes - 1``.

    Writes the ``vocabulary``, the ``model`` and a ``test_report`` for the test split. Returns each labelled
    sequence with its split (``side``), class probabilities (``probs``) and ``predicted`` class.
    """
    spark = sequences.sparkSession
    has_valid_label = col(label_col).between(0, num_classes - 1)
    labelled = materialise(
        sequences.filter(has_valid_label).select("sequence_id", "event_text", label_col)
    )
    split_df = stratified_split(
        labelled, ["sequence_id"], label_col, TEST_SHARE, SPLIT_SEED
    )
    vocabulary = learn_vocabulary(labelled, length).stored(f"{output}/vocabulary")
    encoded = materialise(
        vocabulary.encode(split_df, "sequence_id", "event_text").drop("event_text")
    )
    model = MulticlassClassifier.fit(
        encoded.filter(col("side") == "train"), label_col, num_classes, length
    )
    model.save(spark, f"{output}/model")
    scored = model.predict(encoded).select(
        "sequence_id", label_col, "side", "probs", "predicted"
    )
    test_predictions = scored.filter(col("side") == "test")
    classification_report(test_predictions, label_col, "predicted").write.parquet(
        f"{output}/test_report"
    )
    return scored


def classify_sequences(sequences: DataFrame, artifact_dir: str) -> DataFrame:
    """Add ``probs`` and ``predicted`` using the vocabulary and model saved by ``train_multiclass``."""
    vocabulary = Vocabulary.load(sequences.sparkSession, f"{artifact_dir}/vocabulary")
    model = MulticlassClassifier.load(sequences.sparkSession, f"{artifact_dir}/model")
    return model.predict(vocabulary.encode(sequences, "sequence_id", "event_text"))


def event_multiclass_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a four-class session classifier on labels that combine the tag with an early-checkout flag."""
    has_checkout = array_contains(
        F.slice(event_tokens("event_text"), 1, SEQUENCE_LENGTH), "checkout"
    )
    label = col("tag") + 2 * has_checkout.cast("int")
    sequences = tagged(read_sequences(spark, data_dir)).withColumn("label", label)
    return train_multiclass(
        sequences, "label", 4, new_output_folder(spark, "event_multiclass_train")
    )

"""Model evaluation metrics. Unpartitioned windows in this module only process one row per class."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    get,
    isnotnull,
    lit,
    log,
    size,
    try_divide,
    when,
)

from modelyard.functions.arrays import all_finite, first_argmax
from modelyard.functions.numeric import logistic_loss, divide_or_zero
from modelyard.functions.text import PADDING_ID


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` for each distinct non-null value of a column."""
    return (
        df.filter(isnotnull(column)).groupBy(column).agg(count("*").alias("row_count"))
    )


def example_count(frequency: Column | None = None) -> Column:
    """Return an aggregate expression that counts examples, optionally weighting rows by ``frequency``."""
    return count("*") if frequency is None else coalesce(F.sum(frequency), lit(0))


def accuracy(
    label_col: str, prediction_col: str, frequency: Column | None = None
) -> Column:
    """Return an aggregate expression for the fraction of correctly predicted examples."""
    correct = (col(label_col) == col(prediction_col)).cast("int")
    return try_divide(
        F.sum(correct if frequency is None else correct * frequency),
        example_count(frequency),
    )


def compute_class_weights(
    df: DataFrame, label_col: str, frequency: Column | None = None
) -> DataFrame:
    """Compute the ``example_count`` and two imbalance-correcting weights for each class of a 0/1 label.

    ``balanced_weight`` gives each class the same total weight. ``scale_weight`` is 1 for class 0 and scales
    class 1 to match its total. Each row represents ``frequency`` examples.
    """
    counts = df.groupBy(label_col).agg(example_count(frequency).alias("example_count"))
    class_size = col("example_count")
    all_classes = Window.partitionBy()
    negative_count = F.sum(when(col(label_col) == 0, class_size).otherwise(0)).over(
        all_classes
    )
    return counts.withColumns(
        {
            "balanced_weight": F.sum(class_size).over(all_classes)
            / (count("*").over(all_classes) * class_size),
            "scale_weight": negative_count / class_size,
        }
    )


def classification_report(
    df: DataFrame, label_col: str, prediction_col: str, frequency: Column | None = None
) -> DataFrame:
    """Compute precision, recall, F1 and support for each observed class, along with overall accuracy."""
    confusion_matrix = df.groupBy(label_col, prediction_col).agg(
        example_count(frequency).alias("examples")
    )
    is_actual = col(label_col) == col("class_label")
    is_predicted = col(prediction_col) == col("class_label")

    def count_examples_if(condition: Column) -> Column:
        return F.sum(when(condition, col("examples")).otherwise(0))

    per_class = (
        confusion_matrix.withColumn(
            "class_label", explode(array_distinct(array(label_col, prediction_col)))
        )
        .groupBy("class_label")
        .agg(
            count_examples_if(is_actual).alias("support"),
            count_examples_if(is_predicted).alias("claimed"),
            count_examples_if(is_actual & is_predicted).alias("right"),
        )
    )
    true_positives = col("right")
    support = col("support")
    predicted_positives = col("claimed")
    all_classes = Window.partitionBy()
    return per_class.select(
        "class_label",
        divide_or_zero(true_positives, predicted_positives).alias("class_precision"),
        divide_or_zero(true_positives, support).alias("class_recall"),
        divide_or_zero(2 * true_positives, predicted_positives + support).alias("f1"),
        "support",
        (
            F.sum(true_positives).over(all_classes) / F.sum(support).over(all_classes)
        ).alias("accuracy"),
    )


def compute_token_batch_metrics(outputs: DataFrame) -> DataFrame:
    """Compute cross-entropy and accuracy per ``epoch_no`` and ``batch_id`` from logged text model outputs.

    Each position is counted once, and only if its ``logits`` are finite and its ``target_token`` is a valid,
    non-padding index into them. Rows are reduced to a loss and a correctness flag before deduplication, so
    the logits are never shuffled.
    """
    target = col("target_token")
    logits = col("logits")
    is_valid = (target > PADDING_ID) & (target < size(logits)) & all_finite(logits)
    sum_exp = aggregate(
        logits, lit(0.0), lambda acc, logit: acc + exp(logit - col("peak"))
    )
    token_metrics = outputs.withColumn(
        "peak", when(is_valid, array_max(logits).cast("double"))
    ).select(
        "epoch_no",
        "batch_id",
        "example_id",
        "pos",
        (col("peak") - get(logits, target) + log(sum_exp)).alias("loss"),
        when(isnotnull("peak"), first_argmax(logits) == target)
        .cast("int")
        .alias("right"),
    )
    return (
        token_metrics.dropDuplicates(["epoch_no", "example_id", "pos"])
        .groupBy("epoch_no", "batch_id")
        .agg(
            count("loss").alias("position_count"),
            avg("loss").alias("loss"),
            avg("right").alias("accuracy"),
        )
    )


def compute_epoch_metrics(batch_metrics: DataFrame) -> DataFrame:
    """Compute the unweighted mean batch ``loss`` and ``accuracy`` per ``epoch_no``, ignoring nulls."""
    return batch_metrics.groupBy("epoch_no").agg(
        count("loss").alias("batch_count"),
        avg("loss").alias("loss"),
        avg("accuracy").alias("accuracy"),
    )


def compute_adversarial_losses(
    samples: DataFrame, label_smoothing: float = 0.1
) -> DataFrame:
    """Compute the discriminator's real and fake losses and the generator loss from ``logit`` and ``is_real``."""
    is_real, logit = col("is_real"), col("logit")
    loss_as_real = logistic_loss(logit, 1 - label_smoothing / 2)
    loss_as_fake = logistic_loss(logit, label_smoothing / 2)
    return samples.agg(
        count_if(is_real).alias("real_count"),
        count_if(~is_real).alias("fake_count"),
        avg(when(is_real, loss_as_real)).alias("real_loss"),
        avg(when(~is_real, loss_as_fake)).alias("fake_loss"),
        avg(when(~is_real, loss_as_real)).alias("generator_loss"),
    )

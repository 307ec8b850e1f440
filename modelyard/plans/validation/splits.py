"""Cross-validation folds and holdout splits for the event sequences and campaign sends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from modelyard.operators import folds, metrics, splits
from modelyard.operators.unions import union_by_name
from modelyard.session import map_concurrently
from modelyard.sources.campaign_files import label_sends
from modelyard.sources.folders import materialise, new_output_folder
from modelyard.sources.tables import read_table


def _read_sequences(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "event_sequences").select(
        "sequence_id", *columns
    )


def write_holdout(
    df: DataFrame,
    id_column: str,
    label_column: str,
    output_dir: str,
    test_fraction: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Write a stratified split as ``features``, ``labels`` and ``class_counts``, partitioned by ``side``."""
    split_df = splits.stratified_split(
        df.dropna(subset=label_column), [id_column], label_column, test_fraction, seed
    )
    labels = split_df.select(id_column, label_column, "side")
    tables = {
        "features": split_df.drop(label_column),
        "labels": labels,
        "class_counts": labels.groupBy("side", label_column).count(),
    }
    map_concurrently(
        df.sparkSession,
        lambda name: tables[name].write.parquet(
            f"{output_dir}/{name}", partitionBy="side"
        ),
        tables,
    )
    return labels


def kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the sequences to five consecutive folds."""
    return folds.kfold(_read_sequences(spark, data_dir), "sequence_id")


def group_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the sequences to five balanced folds, keeping each device within a single fold."""
    return folds.group_kfold(
        _read_sequences(spark, data_dir, "device_id"), "sequence_id", "device_id"
    )


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the tagged sequences to five folds that each preserve the tag distribution."""
    return folds.stratified_kfold(
        _read_sequences(spark, data_dir, "tag").dropna(), "sequence_id", "tag"
    )


def stratified_group_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign whole campaigns to five folds stratified by ``opened``, and save the per-fold distributions."""
    output_dir = new_output_folder(spark, "stratified_group_kfold")
    sends = label_sends(read_table(spark, data_dir, "campaign_sends")).select(
        "send_id", "campaign", "opened"
    )
    assignments = materialise(
        folds.stratified_group_kfold(sends, "send_id", "campaign", "opened")
    )
    map_concurrently(
        spark,
        lambda column: folds.fold_distribution(assignments, column).write.parquet(
            f"{output_dir}/{column}_shares"
        ),
        ["opened", "campaign"],
    )
    return assignments


def fold_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fold's train and test tag distributions under plain, group and stratified k-fold."""
    tagged = _read_sequences(spark, data_dir, "device_id", "tag").dropna(subset="tag")
    schemes = {
        "plain": lambda: folds.kfold(tagged, "sequence_id"),
        "group": lambda: folds.group_kfold(tagged, "sequence_id", "device_id"),
        "stratified": lambda: folds.stratified_kfold(tagged, "sequence_id", "tag"),
    }
    assignments = map_concurrently(
        spark, lambda name: schemes[name]().withColumn("scheme", lit(name)), schemes
    )
    return folds.fold_distribution(union_by_name(assignments), "tag", by=["scheme"])


def fold_device_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each grouped fold's train and test device distributions, to show that no device is in both."""
    return folds.fold_distribution(group_kfold(spark, data_dir), "device_id")


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sequences per tag, giving the class distribution that a stratified split must preserve."""
    return metrics.value_counts(_read_sequences(spark, data_dir, "tag"), "tag")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly hold out exactly 20% of the tagged sequences, stratified by tag."""
    output_dir = new_output_folder(spark, "stratified_split")
    return write_holdout(
        read_table(spark, data_dir, "event_sequences"), "sequence_id", "tag", output_dir
    )


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the sequences into a reproducible random order."""
    return splits.shuffle(_read_sequences(spark, data_dir), ["sequence_id"])

"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Based on McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Examples are partitioned into
a fixed number of shards. In each epoch, every shard updates a local copy of the state one example at a time,
and the copies are then averaged. The model therefore depends on the data and settings, not on the cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from modelyard.functions.batches import flatten_values, list_lengths
from modelyard.functions.draws import random_int, random_key
from modelyard.llm.logistic import sigmoid
from modelyard.llm.tables import labelled_sample, select_texts
from modelyard.llm.words import (
    RaggedArray,
    hash_strings,
    shingles,
    iter_bounded_batches,
    iter_bounded_slices,
    tokenize,
)
from modelyard.operators.skew import ensure_min_partitions
from modelyard.sources.folders import (
    materialise,
    read_settings,
    store_table,
    write_settings,
)

# Sentinel hash for any token equal to the previous one, so that all consecutive repeats share a feature.
REPEAT_MARKER = np.uint64(1)

# Value of the bias feature. It is close to that of a common word, so both are learned at a similar rate.
BIAS_VALUE = 0.05


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters. ``max_rows`` caps the training set; ``alpha`` and ``beta`` set the learning rates."""

    longest_gram: int = 2
    bits: int = 20
    alpha: float = 100.0
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.0
    epochs: int = 4
    shards: int = 8
    max_rows: int = 40_000
    seed: int = 0


def hash_ngrams(
    texts: pa.Array, max_ngram_size: int, num_features: int
) -> list[RaggedArray]:
    """Return the hashed feature indices of each text's n-grams, as one array per n-gram size."""
    vocabulary, tokens = tokenize(texts)
    hashes = RaggedArray(hash_strings(vocabulary)[tokens.values], tokens.counts)
    row_ids = tokens.owners()
    hashes.values[1:][
        (hashes.values[1:] == hashes.values[:-1]) & (row_ids[1:] == row_ids[:-1])
    ] = REPEAT_MARKER
    ngrams = (shingles(hashes, size) for size in range(1, max_ngram_size + 1))
    return [
        RaggedArray((g.values % np.uint64(num_features)).astype(np.int32), g.counts)
        for g in ngrams
    ]


@dataclass(frozen=True)
class QualityModel:
    """One weight per hashed feature, followed by the bias. Feature values are relative n-gram frequencies."""

    weights: np.ndarray
    longest_gram: int

    def probability(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of label 1 for the full text. Null or empty text is scored on the bias alone."""
        broadcast_weights = spark.sparkContext.broadcast(self.weights)
        max_ngram_size = self.longest_gram

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            weights = broadcast_weights.value
            margins = np.zeros(len(texts))
            for row_slice in iter_bounded_slices(texts):
                ngrams = hash_ngrams(texts[row_slice], max_ngram_size, len(weights) - 1)
                dot_products = sum(
                    np.bincount(g.owners(), weights[g.values], len(g.counts))
                    for g in ngrams
                )
                margins[row_slice] = dot_products / np.maximum(
                    sum(g.counts for g in ngrams), 1
                )
            return pa.array(sigmoid(margins + BIAS_VALUE * weights[-1]))

        return score(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for each row, without truncating its text.

        Rows are scored independently, including those with null or duplicate ids, and null text is treated
        as empty. Other columns are ignored, and empty input gives an empty result.
        """
        score = self.probability(docs.sparkSession, col("text"))
        return ensure_min_partitions(select_texts(docs)).select(
            "doc_id", score.alias("score")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the non-zero weights to a new folder."""
        nonzero_indices = np.flatnonzero(self.weights)
        weights_df = spark.createDataFrame(
            pa.table({"slot": nonzero_indices, "weight": self.weights[nonzero_indices]})
        )
        store_table(weights_df, f"{folder}/weights")
        write_settings(
            spark,
            folder,
            {"size": len(self.weights), "longest_gram": self.longest_gram},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityModel":
        """Load a model written by ``save``."""
        settings = read_settings(spark, folder)
        weights_table = spark.read.parquet(f"{folder}/weights").toArrow()
        weights = np.zeros(settings["size"])
        weights[weights_table["slot"].to_numpy()] = weights_table["weight"].to_numpy()
        return cls(weights, settings["longest_gram"])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: FtrlSettings = FtrlSettings(),
) -> QualityModel:
    """Train a model to predict a binary column of ``labels`` using only the text of ``docs``.

    Null, duplicate and conflicting labels are handled as in ``labelled_sample``. If there are no valid
    labels, the model scores every text 0.5.
    """
    sample_df = labelled_sample(
        docs, labels, [label_col], settings.max_rows, settings.seed
    )
    examples_df = _shard_examples(sample_df, settings)
    state = np.zeros((2, 2**settings.bits + 1))
    for _ in range(settings.epochs):
        state += _run_averaged_epoch(examples_df, state, settings)
    return QualityModel(ftrl_weights(*state, settings), settings.longest_gram)


def ftrl_weights(z: np.ndarray, n: np.ndarray, settings: FtrlSettings) -> np.ndarray:
    """Compute the weights from each feature's adjusted gradient sum ``z`` and sum of squared gradients ``n``."""
    denominator = (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
    return -np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0) / denominator


def ftrl_update(
    state: np.ndarray, ngrams: np.ndarray, label: int, settings: FtrlSettings
) -> None:
    """Update ``state`` in place from one example, given as the feature indices of its n-grams."""
    feature_indices, counts = np.unique(
        np.append(ngrams, state.shape[1] - 1), return_counts=True
    )
    feature_values = np.append(counts[:-1] / max(len(ngrams), 1), BIAS_VALUE)
    z, n = state[:, feature_indices]
    weights = ftrl_weights(z, n, settings)
    gradient = (sigmoid(weights @ feature_values) - label) * feature_values
    sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / settings.alpha
    state[:, feature_indices] = z + gradient - sigma * weights, n + gradient**2


def _shard_examples(sample_df: DataFrame, settings: FtrlSettings) -> DataFrame:
    """Return ``label`` and ``grams`` with one partition per shard, each in a seeded random order."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            ngrams = hash_ngrams(batch["text"], settings.longest_gram, 2**settings.bits)
            row_order = np.concatenate([g.owners() for g in ngrams]).argsort(
                kind="stable"
            )
            merged = RaggedArray(
                np.concatenate([g.values for g in ngrams])[row_order],
                sum(g.counts for g in ngrams),
            )
            yield pa.record_batch(
                [batch["label"], merged.to_lists(np.int32)], ["label", "grams"]
            )

    shard_id = random_int(settings.shards, settings.seed, "shard", "doc_id").cast("int")
    partitioned_df = sample_df.repartitionById(settings.shards, shard_id)
    sorted_df = partitioned_df.sortWithinPartitions(
        random_key(settings.seed, "order", "doc_id")
    )
    examples_df = sorted_df.select(col("labels")[0].alias("label"), "text")
    return materialise(examples_df.mapInArrow(featurise, "label int, grams array<int>"))


def _run_averaged_epoch(
    examples_df: DataFrame, state: np.ndarray, settings: FtrlSettings
) -> np.ndarray:
    """Return the state delta averaged over shards. Each shard sends one array, sized by the settings alone."""
    broadcast_state = examples_df.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        for batch in batches:
            ngrams = RaggedArray(
                flatten_values(batch["grams"]), list_lengths(batch["grams"])
            )
            for feature_indices, label in zip(ngrams.each(), batch["label"].to_numpy()):
                ftrl_update(local_state, feature_indices, label, settings)
        yield pa.record_batch(
            {
                "change": [
                    (local_state - broadcast_state.value).astype(np.float32).tobytes()
                ]
            }
        )

    total_delta = np.zeros_like(state)
    for delta in examples_df.mapInArrow(train_shard, "change binary").toArrow()[
        "change"
    ]:
        total_delta += np.frombuffer(delta.as_buffer(), np.float32).reshape(state.shape)
    broadcast_state.unpersist()
    return total_delta / settings.shards

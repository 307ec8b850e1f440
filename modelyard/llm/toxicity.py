"""Toxicity classifier chain: one linear model per category, with earlier probabilities as extra features.

Training a later stage on in-sample predictions from an earlier stage would leak labels. To avoid this, each
model is also refitted once per held-out fold, including feature selection, and later stages train on these
out-of-fold probabilities. See Read et al., "Classifier Chains for Multi-label Classification" (2009).

A few words can make a text toxic regardless of its length. The features are therefore counts of the words
and word prefixes most associated with each category, selected in Spark from the labelled documents.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    explode,
    inline,
    lit,
    log,
    lower,
    sha2,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)

from modelyard.functions.batches import (
    expand_ranges,
    flatten_values,
    from_matrix,
    list_lengths,
)
from modelyard.functions.draws import random_int
from modelyard.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from modelyard.llm.settings import small_arrow_batches
from modelyard.llm.tables import select_texts
from modelyard.llm.words import (
    RaggedArray,
    hash_strings,
    shingles,
    iter_bounded_batches,
    iter_bounded_slices,
    tokenize,
)
from modelyard.operators.ordering import top_n_per_key
from modelyard.operators.sieve import bloom_filter_join
from modelyard.operators.skew import ensure_min_partitions
from modelyard.session import map_concurrently
from modelyard.sources.folders import read_settings, scratch_table, write_settings

STEM_LENGTHS = (3, 4, 5, 6, 7, 8)

# Seed words for weakly labelling toxic examples when the data has no category labels.
CATEGORY_SEEDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}


@dataclass(frozen=True)
class ChainSettings:
    """Training settings. Features need a G statistic of at least ``min_evidence``; ``l1`` prunes further."""

    folds: int = 4
    min_evidence: float = 20.0
    l1: float = 0.5
    l2: float = 0.02
    seed: int = 0


def add_weak_category_labels(
    sample: DataFrame, seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS
) -> DataFrame:
    """Prepend a weak label per category to the single existing label: 1 if toxic and a seed word occurs."""
    words = split(lower("text"), r"\P{L}+")
    is_toxic = col("labels")[0] == 1
    weak_labels = [
        (is_toxic & arrays_overlap(words, lit(list(terms)))).cast("int")
        for terms in seeds.values()
    ]
    return sample.withColumn("labels", concat(array(*weak_labels), "labels"))


def _feature_keys(vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of word and prefix hashes, and the row index of each ``vocab`` entry.

    The matrix has one row per distinct word, with 0 where the word is too short to have a given prefix.
    """
    encoded = vocab.dictionary_encode()
    words = encoded.dictionary
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()
    keys = np.zeros((len(words), 1 + len(STEM_LENGTHS)), np.uint64)
    keys[:, 0] = hash_strings(words)
    for column, stem_length in enumerate(STEM_LENGTHS, 1):
        has_stem = lengths > stem_length
        keys[has_stem, column] = ~hash_strings(
            pc.utf8_slice_codeunits(words.filter(has_stem), 0, stem_length)
        )
    return keys.view(np.int64), encoded.indices.to_numpy()


def count_features(
    vocab: pa.Array, tokens: RaggedArray, selected: np.ndarray | None = None
) -> tuple[RaggedArray, RaggedArray]:
    """Return each text's distinct features and their counts, restricted to ``selected`` if given."""
    keys, key_rows = _feature_keys(vocab)
    mask = keys != 0 if selected is None else np.isin(keys, selected)
    features, codes = np.unique(keys[mask], return_inverse=True)
    word_features = RaggedArray(codes, mask.sum(axis=1))
    word_ids = key_rows[tokens.values]
    feature_ids = codes[
        expand_ranges(word_features.offsets()[word_ids], word_features.counts[word_ids])
    ]
    flat_indices = (
        np.repeat(tokens.owners(), word_features.counts[word_ids]) * len(features)
        + feature_ids
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    text_indices, feature_ids = np.divmod(flat_indices, max(len(features), 1))
    features_per_text = np.bincount(text_indices, minlength=len(tokens.counts))
    return RaggedArray(features[feature_ids], features_per_text), RaggedArray(
        counts, features_per_text
    )


@dataclass(frozen=True)
class TextFeatures:
    """Feature hashes (``cues``), feature counts and token lengths for a batch of texts."""

    cues: RaggedArray
    counts: np.ndarray
    lengths: np.ndarray

    def inputs(self, features: np.ndarray, prev_probs: np.ndarray) -> SparseMatrix:
        """Build the design matrix, with one row per text.

        Columns are log counts of the sorted ``features``, earlier probabilities, log length and an intercept.
        """
        dense = np.column_stack(
            [prev_probs, np.log10(1 + self.lengths / 100), np.ones(len(self.lengths))]
        )
        is_known, (rows, columns) = np.isin(self.cues.values, features), dense.nonzero()
        return SparseMatrix(
            np.concatenate([self.cues.owners()[is_known], rows]),
            np.concatenate(
                [
                    features.searchsorted(self.cues.values[is_known]),
                    len(features) + columns,
                ]
            ),
            np.concatenate([np.log1p(self.counts[is_known]), dense[rows, columns]]),
            (len(dense), len(features) + dense.shape[1]),
        )


@dataclass(frozen=True)
class ToxicityChain:
    """Feature hashes (``cues``) and weights per category, in chain order. The last is overall toxicity."""

    categories: Sequence[str]
    cues: Sequence[np.ndarray]
    weights: Sequence[np.ndarray]

    def probabilities(self, text: Column) -> Column:
        """Return an array of per-category probabilities for the whole text. Null is treated as empty."""

        @arrow_udf("array<double>")
        def predict(texts: pa.Array) -> pa.Array:
            probs = np.zeros((len(texts), len(self.categories)))
            for rows in iter_bounded_slices(texts):
                vocab, tokens = tokenize(texts[rows])
                hashes, counts = count_features(
                    vocab, tokens, np.concatenate(self.cues)
                )
                text_features = TextFeatures(hashes, counts.values, tokens.counts)
                for stage, (features, weights) in enumerate(
                    zip(self.cues, self.weights)
                ):
                    probs[rows, stage] = sigmoid(
                        text_features.inputs(features, probs[rows, :stage]).times(
                            weights
                        )
                    )
            return from_matrix(probs)

        return predict(text)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, a ``<category>_prob`` column per category, and ``kept`` for each row.

        ``kept`` is true when the last probability is at or below the threshold. Rows are scored independently,
        even with null or duplicate ids. Other columns are ignored, and empty input gives empty output.
        """
        probs = self.probabilities(col("text")).alias("chances")
        prob_cols = [
            col("chances")[stage].alias(f"{name}_prob")
            for stage, name in enumerate(self.categories)
        ]
        is_kept = (element_at("chances", -1) <= threshold).alias("kept")
        return (
            ensure_min_partitions(select_texts(docs))
            .select("doc_id", probs)
            .select("doc_id", *prob_cols, is_kept)
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows ``score`` keeps, with all columns. Only hashes of rejected rows are materialised."""
        text = coalesce(col("text").cast("string"), lit(""))
        # The id only salts the join key, so duplicates of one toxic text are spread across tasks.
        join_keys = [
            xxhash64("doc_id").alias("spread"),
            unhex(sha2(text, 256)).alias("digest"),
        ]
        toxic_docs = ensure_min_partitions(docs).filter(
            element_at(self.probabilities(text), -1) > threshold
        )
        with small_arrow_batches(docs.sparkSession):
            toxic_keys = scratch_table(toxic_docs.select(*join_keys))
        keyed_docs = docs.select(*join_keys, struct("*").alias("row"))
        return bloom_filter_join(
            keyed_docs, toxic_keys, toxic_keys.columns, "left_anti"
        ).select("row.*")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the chain to a new folder."""
        stages = (
            [features.tolist(), weights.tolist()]
            for features, weights in zip(self.cues, self.weights)
        )
        write_settings(spark, folder, dict(zip(self.categories, stages)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityChain":
        """Load a chain written by ``save``."""
        stages = read_settings(spark, folder)
        features, weights = zip(*stages.values())
        return cls(
            list(stages),
            [np.array(hashes, np.int64) for hashes in features],
            list(map(np.array, weights)),
        )


def train_chain(
    sample: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ToxicityChain:
    """Fit a chain to a labelled sample whose ``labels`` follow the order of ``categories``.

    Spark extracts and screens the features. The fits for each stage then run concurrently, each in a single
    task that holds the sample's counts for those features. A category without features predicts roughly its
    base rate, or 0.5 if there are no examples.
    """
    examples = scratch_table(_build_deduplicated_examples(sample, settings))
    selected = _screen_features(examples, len(categories), settings)
    train_df = scratch_table(
        _filter_features(examples, np.concatenate(list(selected.values())))
    )
    doc_ids = np.sort(train_df.select("doc_id").toArrow()["doc_id"].to_numpy())

    oof_probs = np.zeros((len(doc_ids), len(categories)))
    features = []
    weights = []
    for stage in range(len(categories)):
        # The last fold index holds nothing out and gives the final model. The last stage needs only that fit.
        folds = (
            range(settings.folds + 1)
            if stage < len(categories) - 1
            else [settings.folds]
        )
        prev_probs, candidates = oof_probs[:, :stage], selected[stage, settings.folds]
        fits = [
            _fit_fold(
                train_df, fold, selected[stage, fold], doc_ids, prev_probs, settings
            )
            for fold in folds
        ]
        final_weights = np.zeros(len(candidates) + stage + 2)
        for fit in chain.from_iterable(
            map_concurrently(sample.sparkSession, lambda df: df.collect(), fits)
        ):
            oof_probs[fit.unseen, stage], final_weights = fit.chances, np.array(
                fit.weights
            )
        zero_indices = np.flatnonzero(final_weights[: len(candidates)] == 0)
        features.append(np.delete(candidates, zero_indices))
        weights.append(np.delete(final_weights, zero_indices))
    return ToxicityChain(categories, features, weights)


def _fit_fold(
    examples: DataFrame,
    holdout_fold: int,
    features: np.ndarray,
    doc_ids: np.ndarray,
    prev_probs: np.ndarray,
    settings: ChainSettings,
) -> DataFrame:
    """Fit with one fold held out and return one row with ``weights`` and holdout probabilities (``chances``).

    ``prev_probs`` is aligned with the sorted ``doc_ids``, and ``unseen`` holds the holdout row indices.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        metadata = []

        def build_inputs(batch: pa.RecordBatch) -> SparseMatrix:
            indices = doc_ids.searchsorted(batch["doc_id"])
            metadata.append(
                np.array(
                    [
                        indices,
                        batch["fold"],
                        pc.list_element(batch["labels"], prev_probs.shape[1]),
                    ]
                )
            )
            hashes = RaggedArray(
                flatten_values(batch["cues"]), list_lengths(batch["cues"])
            )
            text_features = TextFeatures(
                hashes, flatten_values(batch["counts"]), batch["length"].to_numpy()
            )
            return text_features.inputs(features, prev_probs[indices])

        inputs = SparseMatrix.stacked(
            map(build_inputs, batches), len(features) + prev_probs.shape[1] + 2
        )
        if not metadata:
            return
        indices, folds, labels = np.hstack(metadata)
        is_holdout = folds == holdout_fold
        weights = fit_logistic(
            inputs, labels, ~is_holdout * 1.0, len(features), settings.l1, settings.l2
        )
        probs = sigmoid(inputs.only(weights != 0).times(weights[weights != 0]))
        yield pa.record_batch(
            {
                "weights": [weights],
                "unseen": [indices[is_holdout]],
                "chances": [probs[is_holdout]],
            }
        )

    schema = "weights array<double>, unseen array<long>, chances array<double>"
    return examples.coalesce(1).mapInArrow(fit, schema)


def _build_deduplicated_examples(
    sample: DataFrame, settings: ChainSettings
) -> DataFrame:
    """Extract features, keep one example per group of near-duplicates, and assign folds.

    Near-duplicates share the same labels and minimum shingle hash. Without deduplication, their incidental
    words would be selected as features.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            vocab, tokens = tokenize(batch["text"])
            features, counts = count_features(vocab, tokens)
            shingle_hashes = shingles(
                RaggedArray(hash_strings(vocab)[tokens.values], tokens.counts), 8
            )
            min_hashes = [
                int(hashes.min(initial=2**63 - 1)) for hashes in shingle_hashes.each()
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "labels": batch["labels"],
                "family": pa.array(min_hashes, pa.int64()),
                "length": tokens.counts,
                "cues": features.to_lists(np.int64),
                "counts": counts.to_lists(np.int32),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, labels array<int>, family long, length long, cues array<long>, counts array<int>"
    deduped = top_n_per_key(
        sample.mapInArrow(extract_features, schema),
        ["family", "labels"],
        ["doc_id"],
        1,
        "turn",
    )
    fold = random_int(settings.folds, settings.seed, "fold", "family")
    return deduped.withColumn("fold", fold).drop("family", "turn")


def _screen_features(
    examples: DataFrame, num_stages: int, settings: ChainSettings
) -> dict[tuple[int, int], np.ndarray]:
    """Return the sorted features over-represented in positives by a G-test, per (stage, holdout fold)."""
    models = [
        (stage, holdout_fold)
        for stage in range(num_stages)
        for holdout_fold in range(settings.folds + 1)
    ]
    count_exprs = []
    for model_id, (stage, holdout_fold) in enumerate(models):
        is_train = col("fold") != holdout_fold
        count_exprs.append(count_if(is_train).alias(f"rows_{model_id}"))
        count_exprs.append(
            count_if(is_train & (col("labels")[stage] == 1)).alias(
                f"positives_{model_id}"
            )
        )
    totals = examples.agg(*count_exprs).first()
    names = ("rows", "positives")
    contingency_tables = [
        struct(
            lit(model_id).alias("model"),
            *[col(f"{name}_{model_id}").alias(name) for name in names],
            *[
                lit(float(totals[f"{name}_{model_id}"])).alias(f"all_{name}")
                for name in names
            ],
        )
        for model_id in range(len(models))
    ]
    feature_counts = (
        examples.select("fold", "labels", explode("cues").alias("cue"))
        .groupBy("cue")
        .agg(*count_exprs)
    )
    rows, positives, all_rows, all_positives = map(
        col, ("rows", "positives", "all_rows", "all_positives")
    )
    alt_loglik = _log_likelihood(positives, rows) + _log_likelihood(
        all_positives - positives, all_rows - rows
    )
    scored = (
        feature_counts.select("cue", inline(array(*contingency_tables)))
        .filter(positives * all_rows > all_positives * rows)
        .withColumn(
            "evidence", 2 * (alt_loglik - _log_likelihood(all_positives, all_rows))
        )
        .filter(col("evidence") >= settings.min_evidence)
    )
    model_ids, features = (
        column.to_numpy() for column in scored.select("model", "cue").toArrow().columns
    )
    return {
        model: np.sort(features[model_ids == model_id])
        for model_id, model in enumerate(models)
    }


def _log_likelihood(positives: Column, total: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``positives`` out of ``total`` at the observed rate."""
    pos_term, neg_term = (
        when(n > 0, n * log(n / total)).otherwise(0.0)
        for n in (positives, total - positives)
    )
    return pos_term + neg_term


def _filter_features(examples: DataFrame, selected: np.ndarray) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = RaggedArray(
                flatten_values(batch["cues"]), list_lengths(batch["cues"])
            )
            mask = pc.is_in(features.values, pa.array(selected, pa.int64())).to_numpy(
                zero_copy_only=False
            )
            features_per_text = np.bincount(
                features.owners()[mask], minlength=len(batch)
            )
            columns = dict(zip(batch.column_names, batch.columns))
            columns["cues"] = RaggedArray(
                features.values[mask], features_per_text
            ).to_lists(np.int64)
            columns["counts"] = RaggedArray(
                flatten_values(batch["counts"])[mask], features_per_text
            ).to_lists(np.int32)
            yield pa.record_batch(columns)

    return ensure_min_partitions(examples).mapInArrow(filter_batches, examples.schema)

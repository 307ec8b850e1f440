"""Preprocess dialogue pairs for an encoder-decoder model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    size,
)

from modelyard.functions.text import (
    END_TOKEN,
    START_TOKEN,
    masked_suffix_lengths,
    padding_mask,
    word_tokens,
    add_boundary_tokens,
)
from modelyard.operators.skew import ensure_min_partitions
from modelyard.operators.splits import shuffle_batches_per_epoch, with_batch_no
from modelyard.operators.vocabulary import Vocabulary, word_vocabulary
from modelyard.sources.folders import materialise, new_output_folder, store_table
from modelyard.sources.tables import read_table

SENTENCE_LENGTH = 100
BATCH_SIZE = 32
EPOCHS = 10


def read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the QA pairs, dropping rows with a null question or answer."""
    return read_table(spark, data_dir, "qa_pairs").filter(
        isnotnull("question") & isnotnull("answer")
    )


def build_distinct_corpus(pairs: DataFrame) -> DataFrame:
    """Return the distinct questions and answers as ``sentence``, with start and end tokens added to answers."""
    return pairs.select(
        explode(array("question", add_boundary_tokens("answer"))).alias("sentence")
    ).distinct()


def fit_qa_vocabulary(
    pairs: DataFrame, max_vocab_size: int | None = None, length: int = SENTENCE_LENGTH
) -> Vocabulary:
    """Fit a vocabulary on the distinct sentences. ``max_vocab_size`` defaults to the sentence count."""
    corpus = materialise(build_distinct_corpus(pairs))
    return word_vocabulary(
        corpus,
        "sentence",
        corpus.count() if max_vocab_size is None else max_vocab_size,
        length,
    )


def encode_pairs(pairs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add token ID columns for the encoder input, decoder input and decoder target.

    The decoder input is the start token followed by the answer, and the target is the answer followed by
    the end token, so the target is always one token ahead of the input (teacher forcing).
    """
    text_columns = {
        "question_ids": col("question"),
        "decoder_ids": concat(lit(f"{START_TOKEN} "), "answer"),
        "target_ids": concat("answer", lit(f" {END_TOKEN}")),
    }
    encoded = pairs
    for name, text in text_columns.items():
        encoded = vocabulary.encode(encoded, "pair_id", text, into=name)
    return encoded.select(*pairs.columns, *text_columns)


def prepare_examples(
    pairs: DataFrame,
    output: str,
    batch_size: int = BATCH_SIZE,
    length: int = SENTENCE_LENGTH,
) -> DataFrame:
    """Fit and save the ``vocabulary``, encode the pairs with the reloaded copy, and write batched ``examples``."""
    vocabulary = fit_qa_vocabulary(pairs, length=length).stored(f"{output}/vocabulary")
    encoded = encode_pairs(with_batch_no(pairs, ["pair_id"], batch_size), vocabulary)
    examples = encoded.select(
        "pair_id", "batch_no", "question_ids", "decoder_ids", "target_ids"
    )
    return store_table(examples, f"{output}/examples")


def qa_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the pairs as batched encoder, decoder and target token IDs, and save the vocabulary."""
    return prepare_examples(
        read_pairs(spark, data_dir), new_output_folder(spark, "qa_training_examples")
    )


def qa_distinct_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated corpus used to fit the vocabulary."""
    return build_distinct_corpus(read_pairs(spark, data_dir))


def qa_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the size-limited word vocabulary."""
    output = new_output_folder(spark, "qa_vocabulary")
    vocabulary = fit_qa_vocabulary(read_pairs(spark, data_dir)).stored(
        f"{output}/vocabulary"
    )
    return vocabulary.entries.select("token_id", "token", "token_count")


def qa_sequence_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the padding mask for each question and the look-ahead mask for each answer."""
    token_counts = ensure_min_partitions(read_pairs(spark, data_dir)).select(
        "pair_id",
        size(word_tokens("question")).alias("asked"),
        (size(word_tokens("answer")) + 1).alias("fed"),
    )
    return token_counts.select(
        "pair_id",
        padding_mask(col("asked"), SENTENCE_LENGTH).alias("question_mask"),
        masked_suffix_lengths(col("fed"), SENTENCE_LENGTH).alias("decoder_hidden"),
    )


def qa_epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the pairs to fixed batches and shuffle the batch order for each of ten epochs."""
    batched_pairs = with_batch_no(
        read_pairs(spark, data_dir).select("pair_id"), ["pair_id"], BATCH_SIZE
    )
    batches = batched_pairs.groupBy("batch_no").agg(
        count("*").cast("int").alias("batch_size"),
        F.min("pair_id").alias("first_pair_id"),
        F.max("pair_id").alias("last_pair_id"),
    )
    return shuffle_batches_per_epoch(batches, EPOCHS)

"""Text model outputs: answer generation, token ID decoding and training metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, get, isnotnull, lit

from modelyard.functions.text import word_tokens, add_boundary_tokens
from modelyard.operators import metrics
from modelyard.operators.decoding import adjacent_token_counts, greedy_decode
from modelyard.operators.skew import ensure_min_partitions
from modelyard.operators.vocabulary import Vocabulary
from modelyard.plans.dialogue.examples import SENTENCE_LENGTH, read_pairs
from modelyard.sources.tables import read_table


def cue(question_col: str) -> Column:
    """Return the question's first token, used as the decoding context, or '' if it has no tokens."""
    return coalesce(get(word_tokens(question_col), 0), lit(""))


def decode_outputs(outputs: DataFrame, vocabulary_folder: str) -> DataFrame:
    """Decode each ``pair_id``'s ``token_ids`` to text with a saved vocabulary, stopping at the end token."""
    decoded = Vocabulary.load(outputs.sparkSession, vocabulary_folder).decode(
        outputs, "pair_id", "token_ids"
    )
    return decoded.select("pair_id", "decoded", "token_count", "ended")


def qa_greedy_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily decode an answer to each question from bigram counts conditioned on its first token."""
    pairs = ensure_min_partitions(read_pairs(spark, data_dir))
    bigram_counts = adjacent_token_counts(
        pairs, cue("question"), word_tokens(add_boundary_tokens("answer"))
    )
    questions = read_table(spark, data_dir, "qa_pairs").filter(isnotnull("question"))
    prompts = questions.select("pair_id", cue("question").alias("context"))
    return greedy_decode(prompts, "pair_id", bigram_counts, SENTENCE_LENGTH).drop(
        "context"
    )


def token_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training batch's cross-entropy and accuracy over its non-padding positions."""
    return metrics.compute_token_batch_metrics(
        read_table(spark, data_dir, "token_outputs")
    )


def token_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the learning curve as the unweighted mean of batch loss and accuracy per epoch."""
    return metrics.compute_epoch_metrics(token_batch_metrics(spark, data_dir))

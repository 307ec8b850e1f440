"""Batch inference with text models: embeddings and reply generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import least, lit

from modelyard.operators.inference import TENSOR_OUTPUT, SavedModel, array_input
from modelyard.operators.prefix_decoding import TokenScorer, decode_replies
from modelyard.operators.reply_scorers import VotingScorer
from modelyard.operators.skew import ensure_min_partitions
from modelyard.operators.vocabulary import Vocabulary
from modelyard.plans.dialogue.examples import SENTENCE_LENGTH, read_pairs
from modelyard.sources.folders import new_output_folder, store_table
from modelyard.sources.tables import read_table


def embed_texts(
    texts: DataFrame,
    key: str,
    vocabulary_folder: str,
    model: SavedModel,
    output: str,
    batch_size: int = 256,
    input_name: str = "token_ids",
    output_name: str = "embedding",
) -> DataFrame:
    """Embed the ``text`` of each ``key`` with a saved model and write the result to ``embeddings``.

    Texts are encoded with a saved vocabulary, then truncated or padded to its sequence length. Null text is
    treated as empty. ``token_count`` is the number of input tokens, excluding padding.
    """
    vocabulary = Vocabulary.load(texts.sparkSession, vocabulary_folder)
    inputs = {input_name: array_input("token_ids", vocabulary.length)}
    (embedding,) = model.predict(inputs, {output_name: TENSOR_OUTPUT}, batch_size)
    token_count = least("token_count", lit(vocabulary.length)).alias("token_count")
    encoded = vocabulary.encode(ensure_min_partitions(texts), key, "text")
    embeddings = encoded.select(
        key, token_count, embedding["values"].alias("embedding")
    )
    return store_table(embeddings, f"{output}/embeddings")


def write_replies(
    prompts: DataFrame,
    key: Sequence[str],
    scorer: TokenScorer,
    output: str,
    max_tokens: int = SENTENCE_LENGTH,
) -> DataFrame:
    """Greedily decode a reply to the ``text`` of each ``key`` using ``scorer``, and write the ``replies``."""
    replies = decode_replies(prompts, key, "text", scorer, max_tokens)
    return store_table(replies.drop("text"), f"{output}/replies")


def qa_prefix_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a next-token scorer on questions and answer prefixes, then generate a reply to every utterance."""
    output = new_output_folder(spark, "qa_prefix_decode")
    VotingScorer.fit(read_pairs(spark, data_dir), SENTENCE_LENGTH).save(
        spark, f"{output}/scorer"
    )
    pairs = ensure_min_partitions(read_table(spark, data_dir, "qa_pairs"))
    prompts = pairs.unpivot("pair_id", ["question", "answer"], "source", "text").dropna(
        subset="text"
    )
    return write_replies(
        prompts,
        ["pair_id", "source"],
        VotingScorer.load(spark, f"{output}/scorer"),
        output,
    )

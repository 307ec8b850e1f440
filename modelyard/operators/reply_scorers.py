"""Next-token scorers for ``prefix_decoding``: voting over training dialogue, and a saved neural network."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    concat_ws,
    count,
    explode,
    get,
    lit,
    log,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    zip_with,
)

from modelyard.functions.text import END_TOKEN, START_TOKEN, UNKNOWN_ID, word_tokens
from modelyard.operators.inference import OutputSpec, SavedModel, array_input
from modelyard.operators.prefix_decoding import DecodingState, hash_context
from modelyard.operators.skew import salted_join, ensure_min_partitions
from modelyard.operators.vocabulary import Vocabulary
from modelyard.sources.folders import materialise, read_settings, write_settings

EXAMPLE_SCHEMA = "question array<string>, answer array<string>, copies bigint"


@dataclass(frozen=True)
class VotingScorer:
    """Scores the next token by a vote among the examples that best match the prompt.

    A prompt's neighbours are the ``examples`` whose question has the longest common prefix with it, up to
    ``prompt_tokens`` tokens. Neighbours whose answer starts with the current reply vote for their next token.
    """

    examples: DataFrame
    prompt_tokens: int

    @classmethod
    def fit(cls, pairs: DataFrame, prompt_tokens: int) -> Self:
        """Count each distinct ``question`` and ``answer`` pair, truncating answers at the first end token."""
        tokenised = pairs.select(
            F.slice(word_tokens("question"), 1, prompt_tokens).alias("question"),
            array_append(word_tokens("answer"), END_TOKEN).alias("answer"),
        )
        truncated = F.slice(
            "answer", 1, array_position("answer", END_TOKEN).cast("int")
        ).alias("answer")
        return cls(
            tokenised.groupBy("question", truncated).agg(count("*").alias("copies")),
            prompt_tokens,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the examples, then the settings."""
        self.examples.write.parquet(f"{folder}/examples")
        write_settings(spark, folder, {"prompt_tokens": self.prompt_tokens})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a scorer written by ``save``."""
        examples = ensure_min_partitions(
            spark.read.schema(EXAMPLE_SCHEMA).parquet(f"{folder}/examples")
        )
        return cls(examples, **read_settings(spark, folder))

    def read(self, prompts: DataFrame, key: Sequence[str], text: str) -> DecodingState:
        """Build the initial decoding state, adding each prompt's matched prefix length as ``matched_tokens``.

        The matched prefix determines the prompt's neighbours, so its hash is used as the context.
        """
        tokens = F.slice(word_tokens(text), 1, self.prompt_tokens)
        tokenised = materialise(prompts.withColumn("_tokens", tokens))
        example_prefixes = self.examples.select(
            explode(_prefix_hashes("question")).alias("context"), "*"
        )
        prompt_prefixes = tokenised.select(
            *key, posexplode(_prefix_hashes("_tokens")).alias("length", "context")
        )
        common_prefixes = salted_join(
            prompt_prefixes,
            example_prefixes.select("context").distinct(),
            ["context"],
            key,
        )
        longest_matches = common_prefixes.groupBy(*key).agg(
            F.max("length").alias("matched_tokens")
        )
        matched = tokenised.join(longest_matches, list(key), "left").fillna(
            {"matched_tokens": 0}
        )
        context = hash_context(F.slice("_tokens", 1, col("matched_tokens")))
        with_context = materialise(
            matched.withColumn("context", context).drop("_tokens")
        )

        neighbours = salted_join(
            example_prefixes,
            with_context.select("context").distinct(),
            ["context"],
            ["question", "answer"],
        )
        voters = neighbours.groupBy("context", "answer").agg(
            F.sum("copies").alias("copies")
        )
        return DecodingState(with_context, _VotingState(materialise(voters)).vote)


def _prefix_hashes(tokens_col: str) -> Column:
    """Return the context hash of every token prefix, starting with the empty prefix."""
    lengths = sequence(lit(0), size(tokens_col))
    return transform(
        lengths, lambda length: hash_context(F.slice(tokens_col, 1, length))
    )


@dataclass
class _VotingState:
    """Tracks the ``voters`` (``context``, ``answer``, ``copies``) whose answer still matches the reply."""

    voters: DataFrame

    def vote(self, unfinished: DataFrame) -> DataFrame:
        """Return each context's top-voted token, plus the following tokens that all its voters agree on."""
        joined = salted_join(self.voters, unfinished, ["context"], ["answer"])
        matching = joined.filter(F.slice("answer", 1, size("reply")) == col("reply"))
        remaining = materialise(
            matching.select(*self.voters.columns, size("reply").alias("spoken"))
        )
        self.voters = remaining.drop("spoken")

        suffix = F.slice("answer", col("spoken") + 1, size("answer"))
        vote_counts = remaining.groupBy(
            "context", get("answer", "spoken").alias("token")
        ).agg(
            F.sum("copies").alias("votes"),
            F.min(suffix).alias("first"),
            F.max(suffix).alias("last"),
        )
        winner = F.min(
            struct((-col("votes")).alias("behind"), "token", "votes", "first", "last")
        )
        results = vote_counts.groupBy("context").agg(
            winner.alias("winner"), F.sum("votes").alias("turnout")
        )
        # The common prefix of the first and last suffixes in sort order is common to all of them.
        token_matches = zip_with(
            "winner.first", "winner.last", lambda left, right: left.eqNullSafe(right)
        )
        prefix_length = (
            array_position(array_append(token_matches, False), False).cast("int") - 1
        )
        log_prob = log(col("winner.votes") / col("turnout")).alias("log_prob")
        return results.select(
            "context",
            F.slice("winner.first", 1, prefix_length).alias("tokens"),
            log_prob,
        )


def _greedy_token(logits: np.ndarray) -> tuple[int, float]:
    token_id = UNKNOWN_ID + 1 + int(logits[UNKNOWN_ID + 1 :].argmax())
    return token_id, float(logits[token_id] - np.logaddexp.reduce(logits.astype(float)))


@dataclass(frozen=True)
class NeuralScorer:
    """Scores the next token with a pretrained model that uses the token ids of ``vocabulary``.

    The model takes padded ``prompt_ids`` and ``reply_ids`` (the latter beginning with the start token) and
    returns next-token ``logits``. Padding and unknown tokens are never selected, and ties go to the smaller
    id. Each task outputs only the selected token and its log probability, not the full logits.
    """

    model: SavedModel
    vocabulary: Vocabulary
    batch_size: int = 256

    def read(self, prompts: DataFrame, key: Sequence[str], text: str) -> DecodingState:
        """Build the initial decoding state. Prompts with identical tokens share a context."""
        vocabulary = self.vocabulary
        with_context = materialise(
            prompts.withColumn("context", hash_context(vocabulary.tokens(text)))
        )
        encoded = vocabulary.encode(
            with_context.dropDuplicates(["context"]), "context", text, "prompt_ids"
        )
        unique_prompts = materialise(encoded.select("context", "prompt_ids"))
        inputs = {
            name: array_input(name, vocabulary.length)
            for name in ("prompt_ids", "reply_ids")
        }
        outputs = {"logits": OutputSpec("token_id int, log_prob double", _greedy_token)}
        (prediction,) = self.model.predict(inputs, outputs, self.batch_size)

        def predict_next_token(unfinished: DataFrame) -> DataFrame:
            reply_text = concat_ws(" ", lit(START_TOKEN), "reply")
            input_df = vocabulary.encode(
                unfinished.join(unique_prompts, "context"),
                "context",
                reply_text,
                "reply_ids",
            )
            predicted = materialise(
                input_df.select("context", prediction.alias("choice"))
            ).select("context", "choice.*")
            decoded = salted_join(
                predicted, vocabulary.entries, ["token_id"], ["context"]
            )
            return decoded.select("context", array("token").alias("tokens"), "log_prob")

        return DecodingState(with_context, predict_next_token)

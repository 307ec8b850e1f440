"""Greedy decoding with any scorer that conditions on the prompt and the full generated prefix.

All prompts are decoded together, one Spark step at a time, and finished ones are filtered out. Prompts that
are equivalent to the scorer share a *context* and are decoded once, so duplicates add no decoding cost.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    desc,
    get,
    isnull,
    lit,
    sha2,
    size,
    unhex,
)

from modelyard.functions.text import END_TOKEN
from modelyard.operators.ordering import top_n_per_key
from modelyard.operators.skew import salted_join
from modelyard.operators.unions import union_by_name
from modelyard.sources.folders import materialise


class DecodingState(NamedTuple):
    """The materialised ``prompts`` with their ``context`` key, and a function that scores continuations.

    ``propose`` takes the unfinished (``context``, ``reply``) rows, each of which extends a row from the
    previous call. It returns any number of candidate rows with ``context``, the next ``tokens`` and their
    ``log_prob``. Tokens after the first must have probability 1; including them saves decoding steps.
    """

    prompts: DataFrame
    propose: Callable[[DataFrame], DataFrame]


class TokenScorer(Protocol):
    """Interface for next-token prediction models."""

    def read(
        self, prompts: DataFrame, key: Sequence[str], text: str
    ) -> DecodingState: ...


def hash_context(tokens: Column) -> Column:
    """Hash a token array to a fixed-size key."""
    return unhex(sha2(array_join(tokens, " "), 256))


def decode_replies(
    prompts: DataFrame,
    key: Sequence[str],
    text: str,
    scorer: TokenScorer,
    max_tokens: int,
) -> DataFrame:
    """Greedily decode a reply to the ``text`` of each ``key``, breaking ties in code point order.

    Decoding stops at the end token, when the scorer returns no candidates, or as soon as ``max_tokens`` is
    reached. Adds ``generated``, ``token_count``, ``ended`` (whether the end token was generated) and the
    cumulative ``log_prob``, along with any columns added by the scorer.
    """
    if max_tokens < 1:
        raise ValueError("a reply must be allowed at least one token")
    state = scorer.read(prompts, key, text)
    finished = []
    initial_cols = {"reply": array().cast("array<string>"), "total": lit(0.0)}
    unfinished = materialise(
        state.prompts.select("context").distinct().withColumns(initial_cols)
    )
    while not finished or unfinished.count():
        candidates = state.propose(unfinished.select("context", "reply"))
        step_result = materialise(_decode_step(unfinished, candidates, max_tokens))
        finished.append(step_result.filter("done"))
        unfinished = step_result.filter(~col("done"))

    reply_tokens = array_remove("reply", END_TOKEN)
    replies = union_by_name(finished).select(
        "context",
        array_join(reply_tokens, " ").alias("generated"),
        size(reply_tokens).alias("token_count"),
        array_contains("reply", END_TOKEN).alias("ended"),
        col("total").alias("log_prob"),
    )
    return salted_join(state.prompts, replies, ["context"], key).drop("context")


def _decode_step(
    unfinished: DataFrame, candidates: DataFrame, max_tokens: int
) -> DataFrame:
    top_candidates = top_n_per_key(
        candidates, ["context"], [desc("log_prob"), get("tokens", 0)], 1, "place"
    )
    reply = F.slice(concat("reply", coalesce("tokens", array())), 1, max_tokens)
    is_done = (
        isnull("tokens")
        | array_contains(reply, END_TOKEN)
        | (size(reply) == max_tokens)
    )
    total_log_prob = col("total") + coalesce("log_prob", lit(0.0))
    return unfinished.join(top_candidates, "context", "left").select(
        "context",
        reply.alias("reply"),
        total_log_prob.alias("total"),
        is_done.alias("done"),
    )

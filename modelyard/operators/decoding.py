"""Greedy text generation from a table of scores for ``(context, token, next_token)``."""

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
    count,
    desc,
    element_at,
    explode,
    get,
    lit,
    posexplode_outer,
    size,
)

from modelyard.functions.text import END_TOKEN, START_TOKEN
from modelyard.operators.ordering import top_n_per_key
from modelyard.operators.skew import salted_join
from modelyard.sources.folders import materialise


def adjacent_token_counts(df: DataFrame, context: Column, tokens: Column) -> DataFrame:
    """Build a score table of bigram counts per context."""
    sentences = df.select(context.alias("context"), tokens.alias("tokens"))
    # posexplode_outer stops Spark from inferring a filter on the tokens, which would tokenise twice.
    exploded = sentences.select(
        "context", "tokens", posexplode_outer("tokens").alias("seat", "token")
    )
    bigrams = exploded.withColumn("next_token", get("tokens", col("seat") + 1)).dropna(
        subset="next_token"
    )
    return bigrams.groupBy("context", "token", "next_token").agg(
        count("*").alias("score")
    )


def greedy_decode(
    prompts: DataFrame, key: str, scores: DataFrame, max_tokens: int
) -> DataFrame:
    """Generate text for each prompt's ``context``, following the top-scoring tokens from ``START_TOKEN``.

    Ties are broken by code point order. Decoding stops at ``END_TOKEN``, at a token with no successor, or
    after ``max_tokens``. Adds ``generated``, ``token_count`` and ``ended`` (whether ``END_TOKEN`` was reached).

    Each context is decoded once. Each self-join doubles the path length (pointer jumping), so 100 tokens take
    seven joins. Paths are pruned unless they begin at ``START_TOKEN`` or where some path ends.
    """
    transitions = scores.filter(col("token") != END_TOKEN)
    best_transitions = top_n_per_key(
        transitions, ["context", "token"], [desc("score"), "next_token"], 1, "place"
    )
    paths = best_transitions.select(
        "context", "token", array("next_token").alias("path")
    )
    for _ in range((max_tokens - 1).bit_length()):
        paths = _double_paths(materialise(paths))
    completions = paths.filter(col("token") == START_TOKEN).select(
        "context", F.slice("path", 1, max_tokens).alias("path")
    )
    path = coalesce("path", array())
    tokens = array_remove(path, END_TOKEN)
    return salted_join(prompts, completions, ["context"], [key], "left").select(
        *prompts.columns,
        array_join(tokens, " ").alias("generated"),
        size(tokens).alias("token_count"),
        array_contains(path, END_TOKEN).alias("ended"),
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    last_token = element_at("path", -1)
    endpoints = paths.select(
        "context", explode(array(last_token, lit(START_TOKEN))).alias("token")
    ).distinct()
    pruned_paths = paths.join(endpoints, ["context", "token"], "left_semi").withColumn(
        "end", last_token
    )
    joined = pruned_paths.join(
        paths.toDF("context", "end", "onward"), ["context", "end"], "left"
    )
    return joined.select(
        "context", "token", concat("path", coalesce("onward", array())).alias("path")
    )

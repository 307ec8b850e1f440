"""Spelling variant grouping: a rare word is a variant of a much more frequent word at edit distance 1.

Texts are aggregated to word counts in the partitions that read them. All later steps work on distinct words.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    regexp_extract_all,
    size,
    when,
)

from modelyard.llm.components import connected_components
from modelyard.llm.expressions import lower_ascii
from modelyard.llm.permuterm import TERMINATOR, find_near_words
from modelyard.llm.tables import select_texts
from modelyard.operators.ordering import with_position
from modelyard.operators.skew import salted_join, ensure_min_partitions
from modelyard.sources.folders import scratch_table


@dataclass(frozen=True)
class SpellingRules:
    """A word is a run of ``min_length`` or more ``letter`` characters that occurs at least ``min_count`` times.

    It is a variant of a word at edit distance 1 that occurs at least ``dominance`` times as often.
    """

    letter: str = r"[A-Za-zÀ-ÿ]"
    min_length: int = 7
    min_count: int = 2
    dominance: int = 10

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.dominance <= 1:
            raise ValueError("min_length must be at least 1, and dominance more than 1")


def word_occurrences(
    docs: DataFrame, rules: SpellingRules = SpellingRules()
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of at least ``min_length`` letters, with A-Z lowercased.

    Texts are not truncated, and null or empty text yields no words. All rows are processed, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    matches = regexp_extract_all(
        "text", lit(f"{rules.letter}{{{rules.min_length},}}"), 0
    )
    words_df = ensure_min_partitions(select_texts(docs)).select(
        "doc_id", explode(matches).alias("word")
    )
    return words_df.withColumn("word", lower_ascii(col("word")))


def group_spellings(
    occurrences: DataFrame, rules: SpellingRules = SpellingRules()
) -> DataFrame:
    """Group spelling variants, returning one row per distinct ``word`` that meets the minimum length and count.

    - ``n`` is its count, and ``n_near`` is the number of words at edit distance 1.
    - ``form`` is the most frequent of those, with ties broken by code point order, and ``form_n`` is its count.
      Both are null unless ``form_n`` is at least ``dominance`` times ``n``.
    - ``root`` is the last word in the chain of ``form`` links, or the word itself if it has no form.

    Words may have any length. Null words and words containing NUL are skipped, other columns are
    ignored, and empty input gives an empty result.
    """
    words_df = _rank_words(occurrences, rules)
    neighbour_stats_df = (
        find_near_words(ensure_min_partitions(words_df))
        .groupBy("word_no")
        .agg(
            F.sum(size("near")).alias("n_near"),
            F.min(array_min("near")).alias("form_no"),
        )
    )
    candidates_df = neighbour_stats_df.join(
        words_df.toDF("form_no", "form", "form_n"), "form_no"
    )
    is_variant = col("form_n") >= rules.dominance * col("n")
    form_cols = {
        name: when(is_variant, col(name)) for name in ("form_no", "form", "form_n")
    }
    word_forms_df = scratch_table(
        words_df.join(candidates_df, "word_no", "left").withColumns(form_cols)
    )

    # A form has a lower word_no than its variants, so the lowest word_no in a component is its root.
    edges_df = (
        word_forms_df.dropna(subset="form_no")
        .select("word_no", "form_no")
        .toDF("node", "parent")
    )
    root_lookup_df = words_df.select("word_no", "word").toDF("parent", "root")
    node_roots_df = salted_join(
        connected_components(edges_df), root_lookup_df, ["parent"], ["node"]
    )
    return word_forms_df.join(
        node_roots_df.withColumnRenamed("node", "word_no"), "word_no", "left"
    ).select(
        "word",
        "form",
        coalesce("root", "word").alias("root"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        "form_n",
    )


def _rank_words(occurrences: DataFrame, rules: SpellingRules) -> DataFrame:
    """Return ``word_no``, ``word`` and ``n``, ranked by descending count and then by code point order."""
    word = col("word")
    is_valid = (length(word) >= rules.min_length) & ~word.contains(TERMINATOR)
    # Inside the aggregation, the predicate runs once per word. Otherwise Spark would push it down to each occurrence.
    counts_df = occurrences.groupBy(word).agg(when(is_valid, count("*")).alias("n"))
    ranked_df = with_position(
        counts_df.filter(col("n") >= rules.min_count), [desc("n"), word]
    )
    return scratch_table(ranked_df.select(col("position").alias("word_no"), word, "n"))

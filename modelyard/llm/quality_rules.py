"""Line-level quality filtering: remove lines that violate a rule and reject documents that lose too much text.

The filter is a single projection of built-in functions, so it needs no shuffle and no Python UDFs.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    least,
    lit,
    regexp_count,
    regexp_replace,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from modelyard.llm.expressions import (
    WORD_PATTERN,
    let,
    integer_array_sum,
    extract_words,
)
from modelyard.llm.tables import select_texts

SYMBOL_PATTERN = r"[#*$%&|<>]"
SYMBOL_RUN_PATTERN = r"[!?#*$%&|<>~^=+@]{2,}"
# Punctuation that ends a sentence only before whitespace, then punctuation that always does: Chinese, Japanese,
# Urdu, Armenian, Ethiopic, Burmese, Khmer, Tibetan, Mongolian, Canadian syllabics and Devanagari verse.
SENTENCE_END_PATTERN = r"""[.!?…।؟]["'”’»)\]]*(\s|$)|[。！？．｡۔։።፧။។།᠃᙮॥]"""
MENU_SEPARATOR_PATTERN = r"\s[|>»›·•]\s"
LINE_VIOLATIONS = ("navigation", "boilerplate", "punctuation")

# Lines consisting only of one of these phrases are web page buttons or links.
NAVIGATION_PHRASES = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)

# Short lines that contain one of these phrases are legal notices, banners or placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "public license",
    "released under",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level thresholds, followed by document-level thresholds. Lengths are in characters."""

    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    longest_menu_item: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    longest_boilerplate: int = 200
    longest_tail: int = 60
    max_symbol_percent: int = 10

    max_lost_percent: int = 50
    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean each document and flag whether it passes the quality rules.

    Returns ``doc_id``, the ``text_statistics`` counts for the original text, and

    - ``base_failed``: the document has too few words, or too many words in repeated n-grams;
    - ``kept``: ``base_failed`` is false and at most ``max_lost_percent`` of the text was removed;
    - ``n_navigation_lines``, ``n_boilerplate_lines``, ``n_punctuation_lines`` and ``lost_chars``;
    - ``clean_text``: the remaining lines.

    Rows are evaluated independently and without truncation, so null and duplicate ids pass through and empty
    input gives an empty result. Null or empty text has zero for all counts and is not kept. A percentage
    exactly at its threshold passes. Other columns are ignored.
    """
    text = col("text")
    stats_df = select_texts(docs).select(
        "doc_id",
        F.length(text).cast("long").alias("chars"),
        text_statistics(text, rules.window_words).alias("counts"),
        clean_lines(text, rules).alias("cleaned"),
    )
    n_words = col("counts.n_words")
    n_repeat_words = col("counts.n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    within_loss_limit = 100 * col("cleaned.lost_chars") <= rules.max_lost_percent * col(
        "chars"
    )
    flag_cols = [
        base_failed.alias("base_failed"),
        (~base_failed & within_loss_limit).alias("kept"),
    ]
    return stats_df.select("doc_id", "counts.*", *flag_cols, "cleaned.*")


def first_line_violation(line: Column, rules: QualityRules) -> Column:
    """Return the first rule that a line violates, or null. Blank lines pass because they separate paragraphs.

    - navigation: three or more short delimited items, or a standalone navigation phrase;
    - boilerplate: a short line containing a boilerplate phrase;
    - punctuation: no sentence ends within its last ``longest_tail`` characters, or runs of symbols make up
      more than ``max_symbol_percent`` of it.
    """
    length = F.length(line).cast("long")
    item_count = regexp_count(line, lit(MENU_SEPARATOR_PATTERN)).cast("long") + 1
    is_menu = let(
        item_count,
        lambda count: (count >= 3) & (length <= rules.longest_menu_item * count),
    )
    is_link = line.rlike(
        rf"(?iU)^\W*+{_alternation_pattern(rules.navigation_phrases)}\W*+$"
    )
    is_boilerplate = (length <= rules.longest_boilerplate) & line.rlike(
        f"(?iU){_alternation_pattern(rules.boilerplate_phrases)}"
    )
    has_sentence_end = right(rtrim(line), lit(rules.longest_tail)).rlike(
        SENTENCE_END_PATTERN
    )
    symbol_run_chars = length - F.length(regexp_replace(line, SYMBOL_RUN_PATTERN, ""))
    return (
        when(~line.rlike(WORD_PATTERN), lit(None))
        .when(is_menu | is_link, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(
            ~has_sentence_end
            | (100 * symbol_run_chars > rules.max_symbol_percent * length),
            "punctuation",
        )
    )


def _alternation_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def clean_lines(text: Column, rules: QualityRules) -> Column:
    """Remove violating lines and return a struct of line counts per violation, ``lost_chars`` and ``clean_text``."""

    def summarise(checked_lines: Column) -> Column:
        def count_lines(violation: str) -> Column:
            return size(
                F.filter(checked_lines, lambda entry: entry["fault"] == violation)
            ).cast("long")

        removed_lines = F.filter(
            checked_lines, lambda entry: entry["fault"].isNotNull()
        )["line"]
        valid_lines = F.filter(checked_lines, lambda entry: entry["fault"].isNull())[
            "line"
        ]
        return struct(
            *[
                count_lines(violation).alias(f"n_{violation}_lines")
                for violation in LINE_VIOLATIONS
            ],
            F.length(array_join(removed_lines, "")).cast("long").alias("lost_chars"),
            array_join(valid_lines, "\n").alias("clean_text"),
        )

    def check_line(line: Column) -> Column:
        return struct(
            line.alias("line"), first_line_violation(line, rules).alias("fault")
        )

    return let(transform(split(text, "\n"), check_line), summarise)


def text_statistics(text: Column, ngram_size: int = 8) -> Column:
    """Return a struct of five counts for the text.

    ``n_words``; ``word_chars``, the code points in those words; ``n_symbols``; ``n_dup_lines``, the non-blank
    lines that duplicate an earlier line; and ``n_repeat_words``, the words covered by any n-gram of
    ``ngram_size`` words that occurs more than once in the text.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, ngram_size),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    return let(extract_words(text), compute_counts)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count words in repeated n-grams. A hash check rules out most texts; the rest are sorted and compared."""
    starts = sequence(lit(1), size(words) - width + 1)
    hashes = transform(starts, lambda start: xxhash64(F.slice(words, start, width)))

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, width)).alias("words"),
            start.alias("start"),
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (ngram["words"] == prev_ngram["words"]) | (
                ngram["words"] == next_ngram["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        gaps = transform(
            repeated_starts,
            lambda start, i: least(lit(width), start - get(repeated_starts, i - 1)),
        )
        return integer_array_sum(gaps)

    exact_count = let(
        let(sort_array(transform(starts, build_ngram)), find_repeated_starts),
        count_covered_words,
    )
    return (
        when(size(words) <= width, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(exact_count)
    )

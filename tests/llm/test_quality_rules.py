"""Tests for quality rules, checking line filters against hand-computed examples and counts against brute force and SQL."""

import re
from collections import Counter

from modelyard.llm.jobs import quality_verdicts
from modelyard.llm.quality_rules import QualityRules, apply_quality_rules
from modelyard.llm.sql import TEXT_STATISTICS_SQL
from tests.helpers import assert_matches_sql, get_physical_plan, records
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    generate_text,
    read_document_rows,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_counts(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_brute_force_on_edge_case_rows(spark):
    passage = generate_text(1, 9)
    rows = EDGE_CASE_ROWS + [
        (20, "a " * 8),
        (21, "a " * 9),
        (22, f"{passage} {generate_text(2, 42)} {passage}"),
        (23, f"{passage} {generate_text(2, 41)} {passage}"),
        (24, "x <b> & y\n \nx <b> & y\n \nx <b> & y \n"),
        (25, "echo " * 50_000),
    ]
    result_df = apply_quality_rules(documents(spark, rows))
    assert sort_rows(result_df.select(COUNT_COLUMNS)) == sort_rows(
        [reference_quality_counts(*row) for row in rows]
    )
    assert [reference_quality_counts(*row)[-1] for row in rows[-4:-2]] == [False, True]
    assert not result_df.filter("base_failed and kept").count()


def test_removes_failing_lines_and_rejects_documents_that_lose_too_much_text(spark):
    valid_lines = [
        generate_text(1, 40),
        "",
        generate_text(2, 40) + " [3]",
        "「そうです。」",
    ]
    failing_lines = [
        "Home | News | Shop",
        "» Read more",
        "All rights reserved.",
        "no end",
        "BUY!!! NOW!!!",
    ]
    rows = [
        (1, "\n".join(failing_lines[:2] + valid_lines + failing_lines[2:])),
        (2, generate_text(3, 25) + "\n" + generate_text(4, 60).rstrip(".")),
    ]
    cleaned, rejected = records(apply_quality_rules(documents(spark, rows)), "doc_id")
    assert cleaned["clean_text"] == "\n".join(valid_lines) and cleaned["kept"]
    assert [
        cleaned[f"n_{rule}_lines"]
        for rule in ("navigation", "boilerplate", "punctuation")
    ] == [2, 1, 2]
    assert cleaned["lost_chars"] == len("".join(failing_lines))
    assert not rejected["kept"] and not rejected["base_failed"]


def passes_by_hand(line, rules=QualityRules()):
    if not line.strip(" \t\x0b\x0c\r"):
        return True
    n_items = len(re.split(r"(?a)\s[|>»›·•]\s", line))
    is_menu = n_items >= 3 and len(line) <= 30 * n_items
    is_nav_link = re.sub(r"^\W+|\W+$", "", line.lower()) in rules.navigation_phrases
    is_boilerplate = len(line) <= 200 and any(
        phrase in line.lower() for phrase in rules.boilerplate_phrases
    )
    trailing_words = re.split(r"(?a)\s", line.rstrip(" ")[-60:])
    has_terminal_punctuation = any(
        word.rstrip("\"'”’»)]").endswith(tuple(".!?…")) for word in trailing_words
    )
    symbol_run_chars = sum(map(len, re.findall(r"[!?#*$%&|<>~^=+@]{2,}", line)))
    return (
        has_terminal_punctuation
        and 10 * symbol_run_chars <= len(line)
        and not (is_menu or is_nav_link or is_boilerplate)
    )


def test_clean_text_and_kept_flag_match_reference(spark, sample_dir):
    rows = read_document_rows(sample_dir) + EDGE_CASE_ROWS
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        removed_chars = sum(len(line) for line in lines if not passes_by_hand(line))
        is_kept = (
            2 * removed_chars <= len(text or "")
            and not reference_quality_counts(doc_id, text)[-1]
        )
        expected.append((doc_id, is_kept, "\n".join(filter(passes_by_hand, lines))))
    result_df = apply_quality_rules(documents(spark, rows))
    assert sort_rows(result_df.select("doc_id", "kept", "clean_text")) == sort_rows(
        expected
    )


def test_accepts_non_latin_terminal_punctuation(spark):
    rows = [
        (doc_id, generate_text(doc_id, 30).replace(".", terminator))
        for doc_id, terminator in enumerate("۔։።။។།।。")
    ]
    assert apply_quality_rules(documents(spark, rows)).filter("kept").count() == len(
        rows
    )


def test_keeps_document_exactly_at_text_loss_threshold(spark):
    rows = [(1, "abc.\nvwxyz"), (2, "abc.\nuvwxyz")]
    result_df = apply_quality_rules(documents(spark, rows), QualityRules(min_words=1))
    assert sort_rows(result_df.select("doc_id", "kept")) == [(1, True), (2, False)]


def test_handles_empty_input_and_plan_has_no_python_udf_or_shuffle(spark):
    result_df = apply_quality_rules(documents(spark, []))
    assert result_df.count() == 0
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        quality_verdicts(spark, sample_dir).select(COUNT_COLUMNS),
        TEXT_STATISTICS_SQL,
        sample_dir,
    )

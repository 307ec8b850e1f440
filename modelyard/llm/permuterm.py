"""Find words at edit distance 1 using a permuterm index, a sorted table of word rotations.

Each word gets a terminator and is rotated so that each of its characters comes last once. Dropping that
character leaves a prefix. The prefix is shared by every word that differs only in that character, and is a
full rotation of the word with that character deleted. In sorted order, words at edit distance 1 therefore
fall in the same range of equal prefixes. See Garfield, "The Permuterm Subject Index" (1976).

A range holds at most one word per character of the alphabet plus one shorter word, regardless of corpus size
or how many words share a stem, so there are no hot keys. Ranges are hash-partitioned, and each partition is
sorted and scanned independently.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    left,
    lit,
    sequence,
    struct,
    substr,
    substring,
)

from modelyard.llm.words import splitmix64_mix

TERMINATOR = "\0"

# Rotations take space quadratic in the word length, so longer prefixes are sorted by fingerprint instead.
LONGEST_SPELLED = 64


def find_near_words(words: DataFrame) -> DataFrame:
    """Given distinct words (``word_no``, ``word``), return ``word_no`` and a ``near`` array of neighbour ids.

    Words are neighbours if they differ by one inserted, deleted or substituted code point. A word gets one
    row per prefix range with multiple entries, and each of its neighbours appears in exactly one of those
    rows. Words must not contain the terminator.
    """
    prefix_window = Window.partitionBy("prefix")
    ranges = (
        _literal_rotations(words)
        .unionByName(_fingerprinted_rotations(words))
        .withColumn("size", count("*").over(prefix_window))
        .filter(col("size") > 1)
        .withColumn(
            "range", collect_list(struct("word_no", "echo")).over(prefix_window)
        )
    )

    # Deleting either of two repeated letters gives the same word, so that pair would match twice. To deduplicate,
    # ``echo`` flags full rotations and those that drop the second letter, and two flagged rows never match.
    def is_neighbour(other: Column) -> Column:
        return (other.word_no != col("word_no")) & ~(other.echo & col("echo"))

    return ranges.select(
        "word_no", F.filter("range", is_neighbour)["word_no"].alias("near")
    )


def _literal_rotations(words: DataFrame) -> DataFrame:
    """Emit each rotation as a ``prefix`` twice: in full, and without its last character."""
    word = col("word")
    split_pos = col("cut")
    rotation = col("rotation")
    length = F.length(word)
    ends_with_repeat = substring(rotation, -1, 1) == substring(rotation, -2, 1)
    return (
        words.filter(length <= LONGEST_SPELLED + 1)
        .withColumn("cut", explode(sequence(lit(0), length)))
        .withColumn(
            "rotation",
            concat(substr(word, split_pos + 1), lit(TERMINATOR), left(word, split_pos)),
        )
        .withColumn("skipped", explode(lit([0, 1])))
        .filter(
            (col("skipped") <= split_pos) & (length - col("skipped") <= LONGEST_SPELLED)
        )
        .select(
            left(rotation, length + 1 - col("skipped")).alias("prefix"),
            "word_no",
            ((col("skipped") == 0) | ends_with_repeat).alias("echo"),
        )
    )


def _fingerprinted_rotations(words: DataFrame) -> DataFrame:
    """Emit fingerprinted rows for prefixes too long for ``_literal_rotations``, in time linear in word length."""

    def hash_rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            code_points = np.frombuffer(
                row["word"].encode("utf-32-le"), np.uint32
            ).astype(np.uint64)
            prefix_hashes = _prefix_fingerprints(code_points, 0)
            suffix_hashes = _prefix_fingerprints(code_points[::-1], 2)[:, ::-1]
            fingerprints = [prefix_hashes + suffix_hashes]
            dedup_flags = [np.ones(len(code_points) + 1, bool)]
            if len(code_points) - 1 > LONGEST_SPELLED:
                fingerprints.append(prefix_hashes[:, :-1] + suffix_hashes[:, 1:])
                dedup_flags.append(
                    np.append(False, code_points[1:] == code_points[:-1])
                )
            high, low = np.hstack(fingerprints).view(np.int64)
            columns = [
                high,
                low,
                np.full(len(low), row["word_no"]),
                np.concatenate(dedup_flags),
            ]
            yield pa.record_batch(columns, ["high", "low", "word_no", "echo"])

    long_words = words.filter(F.length("word") > LONGEST_SPELLED).select(
        "word_no", "word"
    )
    rotations = long_words.mapInArrow(
        hash_rotations, "high long, low long, word_no long, echo boolean"
    )
    return rotations.select(
        concat_ws("-", F.hex("high"), F.hex("low")).alias("prefix"), "word_no", "echo"
    )


def _prefix_fingerprints(code_points: np.ndarray, salt: int) -> np.ndarray:
    """Return 128-bit fingerprints (two rows) for prefix lengths 0, 1, ... by summing (position, code point) hashes."""
    salts = np.array([[salt], [salt + 1]], np.uint64)
    salted_positions = 4 * np.arange(1, len(code_points) + 1, dtype=np.uint64) + salts
    return np.pad(
        splitmix64_mix(salted_positions << 21 | code_points).cumsum(axis=1),
        ((0, 0), (1, 0)),
    )

"""Synthetic documents for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import read_table_records

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "kept",
    "score",
    "digest",
    "locator",
    "row",
    "masked",
    "version",
    "turn",
    "length",
    "n_words",
    "spans",
    "ids",
    "labels",
    "place",
    "position",
    "component_id",
    "_metadata",
    "_salt",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate a deterministic sentence of random pseudo-words."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3)))
            for _ in range(num_words)
        )
        + "."
    )


# Covers nulls, blank text, very long text, a duplicate row, an ID shared by two texts, and 1- to 4-byte characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, generate_text(4, 60_000)),
    (5, generate_text(5, 40)),
    (5, generate_text(5, 40)),
    (6, generate_text(6, 40)),
    (6, generate_text(60, 40)),
    (None, generate_text(7, 40)),
    (None, None),
    (8, "É é ß   漢字 😀\n\n<|endoftext|> it's\x00 \x1c 12345"),
    (9, "one"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with CONFLICTING_COLUMNS added."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def read_document_rows(data_dir: str) -> list[tuple]:
    """Read the documents table in a data directory as (doc_id, text) tuples."""
    return [
        (row["doc_id"], row["text"])
        for row in read_table_records(data_dir, "documents")
    ]


def sort_rows(rows: DataFrame | list) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )

"""Pipeline from raw documents to packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All stages but the
last preserve their input columns. Null and empty texts are treated as non-toxic, as duplicates of each other
and as free of secrets, so one of them reaches the packing stage. Duplicate rows are reduced to one. An empty
input gives an empty result. No stage truncates long texts, and extra columns pass through unchanged
regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from modelyard.llm.exact_dedup import drop_exact_duplicates
from modelyard.llm.jobs import PACKING_TOKENIZER, toxicity_chain
from modelyard.llm.near_dedup import drop_near_duplicates
from modelyard.llm.packing import pack_documents
from modelyard.llm.secret_scan import SecretScanner, samples_from_corpus
from modelyard.llm.settings import small_arrow_batches
from modelyard.llm.tables import read_corpus
from modelyard.sources.folders import new_output_folder, scratch_scope, store_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled data in ``sf_dir``."""
    with small_arrow_batches(spark):
        return toxicity_chain(spark, sf_dir).drop_toxic(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle overlap of at least 80%), keeping each group's smallest id."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` for the texts that change. No documents are dropped."""
    scanner = SecretScanner.train(samples_from_corpus(docs))
    redacted_df = docs.select(
        struct("*").alias("row"), scanner.redact(col("text")).alias("masked")
    )
    row, masked = col("row"), col("masked")
    updates = {
        "text": masked,
        "n_chars": when(masked != row.text, length(masked)).otherwise(row.n_chars),
    }
    return redacted_df.select(
        *[updates.get(name, row[name]).alias(name) for name in docs.columns]
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document segment a position in a 1,024-token sequence."""
    return pack_documents(docs, PACKING_TOKENIZER)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output is written and read by the next.

    A stage's scratch tables are deleted as soon as its output is written.
    """
    docs = read_corpus(spark, sf_dir)
    output_dir = new_output_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = store_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs

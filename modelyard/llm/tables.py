"""Corpus table schemas and readers, and the labelled sample used to train classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit

from modelyard.operators.skew import broadcast_if_small
from modelyard.operators.splits import bounded_sample
from modelyard.sources.folders import materialise

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which is either a single Parquet file or a folder of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("long"), text.alias("text"))


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_rows: int,
    seed: int,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a ``labels`` array for a random sample of at most ``max_rows`` documents.

    A row of ``labels`` is valid only if its id is not null and all its ``label_cols`` are 0 or 1. Conflicting
    labels for an id resolve to 1. If an id has several texts, the first in sort order is used.
    """
    valid_df = labels.filter(col("doc_id").isNotNull())
    for label_col in label_cols:
        valid_df = valid_df.filter(col(label_col).isin(0, 1))
    merged_df = valid_df.groupBy("doc_id").agg(
        array(*map(F.max, label_cols)).cast("array<int>").alias("labels")
    )
    sample_df = bounded_sample(materialise(merged_df), ["doc_id"], max_rows, seed)
    labelled_df = select_texts(docs).join(broadcast_if_small(sample_df), "doc_id")
    return labelled_df.groupBy("doc_id", "labels").agg(F.min("text").alias("text"))

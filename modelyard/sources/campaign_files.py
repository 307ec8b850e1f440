"""The mail tool's result files: ``<campaign>_OPEN.csv`` and ``<campaign>_NOT_OPEN.csv``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, lit, nullif, substring_index, when

from modelyard.sources.csv_files import DIALECT
from modelyard.sources.manifest import FileManifest

OPENED_SUFFIX = "_OPEN.csv"
NOT_OPENED_SUFFIX = "_NOT_OPEN.csv"
LINE_SCHEMA = "full_name string, email string, band string, flag string"


def label_sends(df: DataFrame) -> DataFrame:
    """Replace ``file_name`` with the ``campaign`` and ``opened`` label parsed from it.

    Rows from files that match neither suffix are dropped.
    """
    file_name = col("file_name")
    # NOT_OPENED_SUFFIX also ends with OPENED_SUFFIX, so check for the longer suffix.
    is_unopened = file_name.endswith(NOT_OPENED_SUFFIX)
    suffix_length = when(is_unopened, len(NOT_OPENED_SUFFIX)).otherwise(
        len(OPENED_SUFFIX)
    )
    return (
        df.filter(file_name.endswith(OPENED_SUFFIX))
        .withColumn("campaign", left(file_name, length(file_name) - suffix_length))
        .withColumn("opened", (~is_unopened).cast("int"))
        .drop("file_name")
    )


def read_campaign_folder(
    spark: SparkSession, folder: str, line_breaks: bool = True
) -> DataFrame:
    """Recursively read the result files in ``folder``, including hidden ones, as one labelled row per send.

    Columns are mapped by position because the headers vary between files. The tool's own open flag is
    stale and is ignored. Bounce lists and backups are never read. Pass ``line_breaks=False`` if no value
    contains a newline, so that Spark can split large files across tasks.
    """
    manifest = FileManifest.of(spark, folder, OPENED_SUFFIX)
    raw_df = manifest.read("csv", LINE_SCHEMA, **DIALECT, multiLine=line_breaks)
    raw_df = raw_df.withColumn("file_name", substring_index("file", "/", -1))
    string_cols = [
        nullif(name, lit("")).alias(name) for name in ("full_name", "email", "band")
    ]
    return label_sends(raw_df).select("campaign", "opened", *string_cols)

"""Helpers for the file paths that Spark reports."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, url_decode


def decode_path(uri: Column) -> Column:
    """Decode a percent-encoded file URI, preserving plus signs instead of turning them into spaces."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))

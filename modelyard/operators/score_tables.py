"""Customer-product scores in wide format (a column per product) or long format (a row per observed score)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, get, greatest, least, lit, sqrt

from modelyard.functions.arrays import indices
from modelyard.functions.numeric import (
    finite,
    finite_columns,
    is_finite,
    divide_or_zero,
)
from modelyard.operators.unions import union_by_name


def merge_scores(
    sources: Sequence[DataFrame], products: Sequence[str], key: str = "email"
) -> DataFrame:
    """Return one row per non-empty key with its maximum finite score per product and minimum ``recency``.

    The merge is idempotent and independent of input order.
    """
    max_scores = [F.max(finite(product)).alias(product) for product in products]
    return (
        union_by_name(sources)
        .filter(col(key) != "")
        .groupBy(key)
        .agg(*max_scores, F.min(finite("recency")).alias("recency"))
    )


def unpivot_scores(
    wide_df: DataFrame, id_cols: Sequence[str], products: Sequence[str]
) -> DataFrame:
    """Unpivot to one row of ``id_cols``, ``product`` and ``score`` per finite score, including zeros."""
    cleaned = wide_df.select(*id_cols, *finite_columns(products))
    return cleaned.unpivot(list(id_cols), list(products), "product", "score").dropna(
        subset="score"
    )


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Return the maximum finite ``rating`` for each ``user_id`` and ``item_id`` pair."""
    return (
        ratings.filter(is_finite("rating"))
        .groupBy("user_id", "item_id")
        .agg(F.max("rating").alias("rating"))
    )


def compute_column_cosines(wide_df: DataFrame, products: Sequence[str]) -> DataFrame:
    """Compute the cosine similarity of every ordered pair of product columns in a single aggregation.

    Null and non-finite scores are treated as 0.
    """
    num_products = len(products)
    filled = wide_df.select(*finite_columns(products)).fillna(0.0)
    dot_products = [
        F.sum(col(a) * col(b))
        for index, a in enumerate(products)
        for b in products[: index + 1]
    ]
    lower_triangle = filled.agg(array(*dot_products).alias("dots"))

    def dot(i: Column, j: Column) -> Column:
        row_index = greatest(i, j)
        return get("dots", (row_index * (row_index + 1) / 2).cast("int") + least(i, j))

    a = (col("pair") / num_products).cast("int")
    b = col("pair") % num_products
    names = lit(list(products))
    pairs = lower_triangle.withColumn("pair", explode(indices(num_products**2)))
    return pairs.select(
        get(names, a).alias("product_a"),
        get(names, b).alias("product_b"),
        divide_or_zero(dot(a, b), sqrt(dot(a, a) * dot(b, b))).alias("similarity"),
    )

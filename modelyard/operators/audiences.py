"""Select mailing audiences from customers with a ``recency`` and an ``open_prob`` in percent."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    log2,
    row_number,
    sequence,
    struct,
    when,
)

from modelyard.functions.arrays import first_argmax
from modelyard.functions.numeric import sum_columns, finite
from modelyard.operators.ordering import with_position
from modelyard.operators.skew import broadcast_if_small
from modelyard.sources.folders import materialise

THRESHOLD = "threshold"
HEADCOUNT = "headcount"
CATCH_ALL_PRODUCT = "other"

# Up to this audience size, each task takes a local top N and only those rows are shuffled.
SMALL_AUDIENCE_LIMIT = 50_000

MAX_RECENCY = 2**31 - 1
STEPS_PER_DOUBLING = 2


def get_category_products(products: Sequence[str], category: str) -> list[str]:
    """Return the products whose name contains the category, so ``book`` matches ``course_bookkeeping``."""
    matching = [product for product in products if category in product]
    if not matching:
        raise ValueError(f"no product belongs to the category {category!r}")
    return matching


def rule_based_open_prob(products: Sequence[str], factor: float = 5) -> Column:
    """Estimate open probability without a model: ``factor`` times the sum of finite scores, clamped to 0..100."""
    total_score = sum_columns(
        coalesce(finite(product), lit(0.0)) for product in products
    )
    return least(greatest(total_score * factor, lit(0.0)), lit(100.0))


def interested_product(
    products: Sequence[str], display_names: Mapping[str, str] | None = None
) -> Column:
    """Return the display name of the product with the highest finite score, taking the first on ties.

    The result is null if there is no score or no display name. Display names default to the part of the
    column name after the first underscore, and a category's catch-all product has none.
    """
    if display_names is None:
        suffixes = {product: product.partition("_")[2] for product in products}
        display_names = {
            product: suffix
            for product, suffix in suffixes.items()
            if suffix != CATCH_ALL_PRODUCT
        }
    labels = array(
        *[lit(display_names.get(product)).cast("string") for product in products]
    )
    return get(labels, first_argmax(array(*map(finite, products))).cast("int"))


def select_audience(
    customers: DataFrame,
    key: Sequence[str],
    method: str,
    max_recency: float = 1000,
    min_open_prob: float = 50,
    headcount: int = 5000,
) -> DataFrame:
    """Select recently active customers and add ``list_rank``, by descending ``open_prob`` and then ``key``.

    Method 'threshold' selects everyone above ``min_open_prob``; 'headcount' selects the top ``headcount``.
    Both ``max_recency`` and ``min_open_prob`` are exclusive bounds.
    """
    recent = customers.filter(finite("recency") < max_recency)
    order = [desc("open_prob"), *key]
    if method == THRESHOLD:
        return _with_list_rank(recent.filter(col("open_prob") > min_open_prob), order)
    if method != HEADCOUNT:
        raise ValueError(
            f"the list method is {THRESHOLD!r} or {HEADCOUNT!r}, not {method!r}"
        )
    if headcount <= SMALL_AUDIENCE_LIMIT:
        rank = row_number().over(Window.orderBy(*order)).cast("long")
        return recent.orderBy(*order).limit(headcount).withColumn("list_rank", rank)
    return _with_list_rank(recent, order).filter(col("list_rank") <= headcount)


def request_validation_error(categories: Sequence[str]) -> Column:
    """Return the validation error message for a list request, or null if it is valid."""
    method = col("list_method")

    def fails(condition: Column) -> Column:
        return ~coalesce(condition, lit(False))

    return (
        when(
            fails(col("product_category").isin(list(categories))),
            "unknown product_category",
        )
        .when(fails(method.isin(THRESHOLD, HEADCOUNT)), "unknown list_method")
        .when(fails(col("max_recency") >= 0), "max_recency is missing or negative")
        .when(
            (method == THRESHOLD) & fails(col("min_open_prob") >= 0),
            "min_open_prob is missing or negative",
        )
        .when(
            (method == HEADCOUNT) & fails(col("num_people") >= 0),
            "num_people is missing or negative",
        )
    )


def select_audiences(
    requests: DataFrame, customers: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Batch version of ``select_audience`` for distinct, valid requests, ranked within each ``request_id``.

    ``customers`` has one row per customer and ``product_category``. Rows are bucketed into one-percent bands
    of ``open_prob``, and each request joins only its candidate bands. This avoids ranking the whole table
    for a small audience.
    """
    with_recency = customers.filter(finite("recency").isNotNull())
    banded = materialise(with_recency.withColumn("band", ceil("open_prob").cast("int")))
    candidate_bands = broadcast_if_small(
        materialise(_find_candidate_bands(requests, banded))
    )
    candidates = (
        banded.join(candidate_bands, ["product_category", "band"])
        .filter(col("recency") < col("max_recency"))
        .select("request_id", "places", *customers.columns)
    )
    ranked = _with_list_rank(candidates, [desc("open_prob"), *key], by=["request_id"])
    return ranked.filter(isnull("places") | (col("list_rank") <= col("places"))).drop(
        "places"
    )


def _find_candidate_bands(requests: DataFrame, banded: DataFrame) -> DataFrame:
    """Return one row per request and candidate band, with the size limit (``places``) of headcount requests.

    A headcount request needs no band below the one where the cumulative count of customers guaranteed to pass
    its recency filter reaches the limit. Counting by coarse recency buckets bounds the histogram's size.
    """

    def recency_bucket(days: Column) -> Column:
        return ceil(STEPS_PER_DOUBLING * log2(greatest(days, lit(0)) + 1.0))

    customer_bucket = recency_bucket(col("recency"))
    max_bucket = recency_bucket(lit(MAX_RECENCY))
    band_desc_window = Window.partitionBy("product_category", "step").orderBy(
        desc("band")
    )
    cumulative_counts = (
        banded.filter(customer_bucket < max_bucket)
        .groupBy("product_category", "band", customer_bucket.alias("own_step"))
        .count()
        .withColumn("step", explode(sequence(col("own_step") + 1, max_bucket)))
        .groupBy("product_category", "step", "band")
        .agg(F.sum(F.sum("count")).over(band_desc_window).alias("people"))
        .groupBy("product_category", "step")
        .agg(collect_list(struct("band", "people")).alias("down_to"))
    )
    is_threshold = col("list_method") == THRESHOLD
    headcount_band = array_max(
        F.filter("down_to", lambda entry: entry.people >= col("num_people"))["band"]
    )
    threshold_band = col("min_open_prob").cast("long") + 1
    min_band = when(is_threshold, threshold_band).otherwise(
        coalesce(headcount_band, lit(0))
    )
    bands = F.filter(sequence(lit(0), lit(100)), lambda band: band >= col("lowest"))
    return (
        requests.withColumn("step", recency_bucket(col("max_recency")))
        .join(cumulative_counts, ["product_category", "step"], "left")
        .withColumns(
            {"lowest": min_band, "places": when(~is_threshold, col("num_people"))}
        )
        .select(
            "request_id",
            "product_category",
            "max_recency",
            "places",
            explode(bands).alias("band"),
        )
    )


def _with_list_rank(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    return with_position(df, order, by).select(
        *df.columns, (col("position") + 1).alias("list_rank")
    )

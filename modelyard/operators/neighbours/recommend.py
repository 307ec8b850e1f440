"""User-based collaborative filtering: recommendations from the ratings of a user's neighbours.

``ratings`` has ``user_id``, ``item_id`` and ``rating`` columns. ``neighbours`` has a few rows per ``user_id``,
each with a ``neighbour_id`` and ``similarity``.
"""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from modelyard.operators.ordering import order_by_score_desc, top_n_per_key
from modelyard.operators.skew import get_core_count, salted_join, estimate_task_count
from modelyard.sources.folders import materialise

USER_ITEM_KEY = ["user_id", "item_id"]

# The join fans out each user to all of their neighbour's ratings, so the salting threshold is low.
REVERSE_NEIGHBOURS_PER_SALT = 5000
RATINGS_PER_TASK = 200_000


def join_neighbour_ratings(neighbours: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per user, neighbour and item rated by that neighbour."""
    lookup_df = ratings.select(
        col("user_id").alias("neighbour_id"), "item_id", "rating"
    )
    salt_options = {
        "rows_per_salt": REVERSE_NEIGHBOURS_PER_SALT,
        "spread_lookup_by": ["item_id"],
    }
    return salted_join(
        materialise(neighbours),
        lookup_df,
        ["neighbour_id"],
        ["user_id"],
        **salt_options,
    )


def _group_by_user_item(
    neighbour_ratings: DataFrame, ratings: DataFrame
) -> GroupedData:
    """Group neighbour ratings by user and item, scaling the partition count with the size of ``ratings``.

    Repartitioning first avoids map-side aggregation. A user's neighbours are in different partitions, so it
    would combine very few rows while buffering them all in memory and spilling to disk.
    """
    num_partitions = estimate_task_count(
        ratings, max(ratings.count() // RATINGS_PER_TASK, get_core_count(ratings))
    )
    return neighbour_ratings.repartition(num_partitions, *USER_ITEM_KEY).groupBy(
        *USER_ITEM_KEY
    )


def compute_neighbour_means(neighbours: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the neighbours' ``rater_count`` and unweighted ``mean_rating`` for each user and item.

    ``strict_mean`` equals that mean if every neighbour rated the item, and is null otherwise.
    """
    with_counts = neighbours.select(
        "user_id",
        "neighbour_id",
        count("*").over(Window.partitionBy("user_id")).alias("neighbour_count"),
    )
    return _group_by_user_item(
        join_neighbour_ratings(with_counts, ratings), ratings
    ).agg(
        count("*").cast("int").alias("rater_count"),
        avg("rating").alias("mean_rating"),
        when(count("*") == F.max("neighbour_count"), avg("rating")).alias(
            "strict_mean"
        ),
    )


def filter_unseen_items(scores: DataFrame, ratings: DataFrame) -> DataFrame:
    """Keep only the scores for items that the user has not rated."""
    return scores.join(ratings, USER_ITEM_KEY, "left_anti")


def recommend_from_neighbours(
    neighbours: DataFrame, ratings: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each user's top unseen items by mean neighbour rating, with ``score`` and ``item_rank``."""
    neighbour_ratings = join_neighbour_ratings(
        neighbours.select("user_id", "neighbour_id"), ratings
    )
    scores = _group_by_user_item(neighbour_ratings, ratings).agg(
        avg("rating").alias("score")
    )
    return top_n_per_key(
        filter_unseen_items(scores, ratings),
        ["user_id"],
        order_by_score_desc("score", "item_id"),
        top_n,
        "item_rank",
    )

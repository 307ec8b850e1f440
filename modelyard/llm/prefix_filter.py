"""Prefix filtering to rule out documents with no near duplicate in another group, without generating pairs.

Shingles are ordered by ascending frequency. The overlap of two sets is at most the number of shingles either
has remaining from their first shared shingle (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). A set's *slack* at a shingle is how far its remaining count exceeds the overlap needed to
match a set of the same size. A match requires the two slacks at some shared shingle to sum to at least zero,
so each set only needs comparing with the largest slack from another group. Pages generated from the same
template are all pruned by this test.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    desc,
    explode,
    row_number,
    struct,
)

from modelyard.operators.ordering import top_n_per_key
from modelyard.operators.skew import lookup_join
from modelyard.sources.folders import materialise


def prefix_postings(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """From materialised sets, return ``doc_id``, ``key`` and ``slack`` for each shingle that could start a match."""
    exploded = shingle_sets.select(
        "doc_id", "digest", "n_shingles", explode("shingles").alias("key")
    )
    shared_shingles = materialise(
        exploded.groupBy("key").count().filter(col("count") > 1)
    )
    n_remaining = row_number().over(
        Window.partitionBy("doc_id", "digest").orderBy(desc("count"), "key")
    )
    ranked = lookup_join(exploded, shared_shingles, ["key"], ["digest"]).withColumn(
        "left", n_remaining.cast("long")
    )
    slack = (100 + min_percent) * col("left") - 2 * min_percent * col("n_shingles")
    prefix_shingles = ranked.filter(
        100 * col("left") >= min_percent * col("n_shingles")
    )
    return prefix_shingles.select("doc_id", "key", slack.alias("slack"))


def find_best_partners(postings: DataFrame) -> DataFrame:
    """From postings with a ``group`` column, return the best ``partner`` for each ``doc_id`` that can still match."""
    candidate = struct("slack", col("doc_id").alias("partner"), "group")
    best_per_group = postings.groupBy("key", "group").agg(
        F.max(candidate).alias("best")
    )
    # The top two groups are enough, since at least one differs from the document's own group.
    top_groups = top_n_per_key(best_per_group, ["key"], [desc("best")], 2, "place")
    top_candidates = materialise(
        top_groups.groupBy("key").agg(collect_list("best").alias("leaders"))
    )
    eligible = F.filter(
        "leaders",
        lambda other: (other["group"] != col("group"))
        & (other["slack"] + col("slack") >= 0),
    )
    joined = lookup_join(postings, top_candidates, ["key"], ["doc_id"])
    return (
        joined.groupBy("doc_id")
        .agg(F.max(array_max(eligible))["partner"].alias("partner"))
        .dropna()
    )

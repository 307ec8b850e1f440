"""Distributed connected components on Spark DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from modelyard.operators.skew import lookup_join
from modelyard.sources.folders import materialise


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, given undirected (``node``, ``parent``) edges.

    That root is returned as ``parent``; the roots themselves have no row.

    In each iteration, a node's edge to its smallest neighbour is shortcut to that neighbour's smallest, and
    every other edge is rewired to its endpoints' smallest neighbours. The edge count never grows, and path
    lengths halve. See Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components" (2019).
    """
    edges = _orient_edges(input_edges, col("node"), col("parent"), moved=lit(True))
    while edges.filter("moved").count():
        min_parents = materialise(
            edges.groupBy("node").agg(F.min("parent").alias("node_best"))
        )
        joined = lookup_join(edges, min_parents, ["node"], ["parent"])
        joined = lookup_join(
            joined,
            min_parents.toDF("parent", "parent_best"),
            ["parent"],
            ["node"],
            "left",
        )
        is_min_edge = col("parent") == col("node_best")
        src = when(is_min_edge, col("node")).otherwise(col("node_best"))
        moved = ~is_min_edge | col("parent_best").isNotNull()
        edges = _orient_edges(joined, src, coalesce("parent_best", "parent"), moved)
    return edges.drop("moved")


def _orient_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller endpoint, and deduplicate."""
    endpoints = [greatest(src, dst).alias("node"), least(src, dst).alias("parent")]
    return materialise(
        df.filter(src != dst).groupBy(*endpoints).agg(bool_or(moved).alias("moved"))
    )

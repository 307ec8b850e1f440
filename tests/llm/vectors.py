"""Synthetic embeddings for tests."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the vector operators use internally.
CONFLICTING_COLUMNS = (
    "vector",
    "shard",
    "block",
    "position",
    "group_size",
    "turn",
    "node",
    "score",
    "is_anchor",
)
CONFLICTING_COLUMNS += ("landmark", "ball", "centre", "radius")

# Rows with null or non-finite values, which are excluded from every search.
INVALID_ROWS = [
    (None, [1.0, 1.0], 0),
    (9000, None, 0),
    (9010, [1.0, None], 0),
    (9020, [math.nan, 1.0], 0),
    (9030, [-math.inf, 1.0], 1),
]


def generate_clustered_vectors(
    count: int, width: int, num_clusters: int, noise_std: float, seed: int = 0
) -> np.ndarray:
    """Generate vectors by adding Gaussian noise to random cluster centres."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(num_clusters, width))[
        rng.integers(0, num_clusters, count)
    ]
    return centres + noise_std * rng.normal(size=(count, width))


def embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (vec_id, embedding, label) rows and add the conflicting columns."""
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})

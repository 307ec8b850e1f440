"""Approximate nearest neighbour search by cosine similarity, using a robustly pruned graph per shard.

Every row is indexed, and build time is linear in the row count. Queries are sent in blocks to each shard,
where a beam search finds candidates in single precision. Candidates are reranked by exact cosine in double
precision, and each task emits only the top k per query. Vectors with the same direction share a node, so
duplicates add no cost.

An index may also have *landmarks*, a random sample of its rows. Rows are then sharded in order of their
nearest landmark, and a query can probe only nearby shards, so that its cost does not grow with the index.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, explode, lit, size, try_divide

from modelyard.functions.arrays import all_finite
from modelyard.functions.batches import expand_ranges, from_matrix
from modelyard.llm.pruned_graph import NO_NODE, beam_search, build_edges
from modelyard.llm.shards import Shards, to_padded_matrix
from modelyard.operators.ordering import top_n_per_key
from modelyard.operators.skew import lookup_join
from modelyard.operators.splits import bounded_sample
from modelyard.sources.folders import exists, materialise

BEAM_WIDTH = 96
QUERIES_PER_STEP = 128
MAX_LANDMARK_VALUES = 16_000_000

GRAPH_SCHEMA = "node int, edges array<int>"
MATCH_SCHEMA = "query_id long, vec_id long, score double"

# Takes a shard's points and edges, the queries and a width, and returns that many candidate nodes per query.
CandidateGenerator = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class GraphSettings:
    """Build settings. Each node keeps ``degree`` edges, pruned with ``alpha`` from a beam of ``build_width``.

    For searches that probe only some shards, set ``landmarks`` to a few times the number of shards.
    """

    degree: int = 32
    build_width: int = 64
    alpha: float = 1.2
    rows_per_shard: int = 8192
    seed: int = 0
    landmarks: int = 0

    def __post_init__(self) -> None:
        if min(self.degree, self.build_width, self.alpha, self.rows_per_shard) < 1:
            raise ValueError("the sizes and alpha must be at least 1")


@dataclass(frozen=True)
class GraphIndex:
    """A graph index over rows of ``vec_id`` and ``embedding``. Queries have the same two columns.

    Both indexed rows and queries are dropped if the id or vector is null, the vector is empty or zero, or a
    component is null or not finite. Rows are deduplicated by id, keeping the vector that sorts first. Short
    vectors are zero-padded. Other columns are ignored, and empty input gives an empty result.
    """

    shards: Shards
    landmarks: np.ndarray | None = None

    @classmethod
    def build(
        cls,
        embeddings_df: DataFrame,
        folder: str,
        settings: GraphSettings = GraphSettings(),
    ) -> "GraphIndex":
        """Index every row and write the graphs to a new folder."""
        vectors_df = _select_valid_vectors(embeddings_df)
        build_graph = partial(_build_graph_columns, settings=settings)
        sort_columns, landmarks = ["vec_id"], None
        if settings.landmarks > 0:
            vectors_df = materialise(_deduplicate_by_id(vectors_df))
            landmarks_df = bounded_sample(
                vectors_df, ["vec_id"], settings.landmarks, settings.seed
            )
            landmarks_df.write.parquet(f"{folder}/landmarks")
            landmarks = _read_landmarks(vectors_df.sparkSession, folder)
        if landmarks is not None:
            vectors_df = vectors_df.withColumn(
                "landmark", _nearest_landmarks(landmarks, 1)[0]
            )
            sort_columns = ["landmark", "vec_id"]
        return cls(
            Shards.build(
                vectors_df,
                sort_columns,
                settings.rows_per_shard,
                build_graph,
                GRAPH_SCHEMA,
                folder,
            ),
            landmarks,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "GraphIndex":
        """Load an index written by ``build``."""
        return cls(Shards.load(spark, folder), _read_landmarks(spark, folder))

    def search(
        self,
        queries: DataFrame,
        count: int = 5,
        width: int = BEAM_WIDTH,
        probes: int | None = None,
    ) -> DataFrame:
        """Return each query's top ``count`` matches as ``query_id``, ``rank``, ``vec_id`` and cosine ``score``.

        The row with the query's own id is excluded, and ties go to the smaller id. A wider beam improves
        recall but is slower. By default a query searches every shard. With ``probes``, it searches only the
        shards holding rows assigned to its ``probes`` nearest landmarks, which suits clustered vectors.
        """
        return self._nearest(
            queries, count, width, lambda *args: beam_search(*args)[0], probes
        )

    def recall(
        self,
        queries: DataFrame,
        count: int = 5,
        width: int = BEAM_WIDTH,
        probes: int | None = None,
    ) -> float | None:
        """Return the recall of ``search`` against brute force, or None if there are no true neighbours."""
        matches_df = self.search(queries, count, width, probes).select(
            "query_id", "vec_id", lit(1).alias("hit")
        )
        ground_truth_df = self._nearest(
            queries, count, width, _brute_force_search
        ).join(matches_df, ["query_id", "vec_id"], "left")
        return ground_truth_df.agg(try_divide(F.count("hit"), F.count("*"))).first()[0]

    def visits(self, queries: DataFrame, probes: int | None = None) -> DataFrame:
        """Route queries to shards, returning ``query_id``, ``vector`` and ``shard`` for each beam search to run."""
        if probes is not None and probes < 1:
            raise ValueError("a query probes at least one landmark")
        valid_queries_df = materialise(
            _deduplicate_by_id(_select_valid_vectors(queries)).withColumnRenamed(
                "vec_id", "query_id"
            )
        )
        if probes is None or self.landmarks is None:
            return self.shards.to_every_shard(valid_queries_df)
        landmark_shards_df = materialise(
            self.shards.rows.select("landmark", "shard").distinct()
        )
        probes_df = valid_queries_df.select(
            "query_id",
            explode(_nearest_landmarks(self.landmarks, probes)).alias("landmark"),
        )
        routes_df = lookup_join(
            probes_df, landmark_shards_df, ["landmark"], ["query_id"]
        ).select("query_id", "shard")
        return valid_queries_df.join(materialise(routes_df.distinct()), "query_id")

    def _nearest(
        self,
        queries: DataFrame,
        count: int,
        width: int,
        propose: CandidateGenerator,
        probes: int | None = None,
    ) -> DataFrame:
        search_shard = partial(
            _search_graph, count=count, width=max(width, count + 1), propose=propose
        )
        matches_df = self.shards.search(
            self.visits(queries, probes), search_shard, MATCH_SCHEMA
        )
        ranked_df = top_n_per_key(
            matches_df, ["query_id"], [desc("score"), "vec_id"], count, "rank"
        )
        return ranked_df.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(embeddings_df: DataFrame) -> DataFrame:
    valid_df = embeddings_df.filter(
        all_finite("embedding") & F.exists("embedding", lambda value: value != 0)
    )
    return valid_df.select(col("vec_id").cast("long"), col("embedding").alias("vector"))


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return top_n_per_key(
        df.dropna(subset="vec_id"), ["vec_id"], ["vector"], 1, "turn"
    ).drop("turn")


def _read_landmarks(spark: SparkSession, folder: str) -> np.ndarray | None:
    """Return an index's landmarks as sorted, distinct unit vectors, or None if it has none."""
    if not exists(spark, f"{folder}/landmarks"):
        return None
    landmarks_df = spark.read.parquet(f"{folder}/landmarks")
    num_values = landmarks_df.agg(F.count("*") * F.max(size("vector"))).first()[0] or 0
    if num_values > MAX_LANDMARK_VALUES:
        raise ValueError(
            f"the landmarks have over {MAX_LANDMARK_VALUES} components in all; choose fewer"
        )
    return (
        np.unique(_ScaledVectors(landmarks_df.toArrow()["vector"]).units, axis=0)
        if num_values
        else None
    )


def _nearest_landmarks(landmarks: np.ndarray, count: int) -> Column:
    """Return the indices of the ``count`` landmarks nearest to each row's ``vector``."""

    @arrow_udf("array<long>")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        unit_vectors = _ScaledVectors(vectors, landmarks.shape[1]).units[
            :, : landmarks.shape[1]
        ]
        batches = np.array_split(
            unit_vectors, len(unit_vectors) // QUERIES_PER_STEP + 1
        )
        return from_matrix(
            np.vstack([_top_k_by_cosine(landmarks, batch, count) for batch in batches])
        )

    return find_nearest("vector")


def _top_k_by_cosine(points: np.ndarray, queries: np.ndarray, count: int) -> np.ndarray:
    return np.argpartition(
        -queries.astype(float) @ points.T, min(count, len(points)) - 1
    )[:, :count]


class _ScaledVectors:
    """Double-precision vectors with their ``norms`` and single-precision unit vectors (``units``).

    Each vector is scaled by a power of two, which preserves cosines and avoids overflow or underflow in the norm.
    """

    def __init__(self, column: pa.ChunkedArray, width: int = 1):
        matrix = to_padded_matrix(column, width).astype(float)
        self.values = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.linalg.norm(self.values, axis=1)
        self.units = (self.values / self.norms[:, None]).astype(np.float32)


def _build_graph_columns(
    shard: pa.Table, settings: GraphSettings
) -> dict[str, pa.Array]:
    unique_vectors, inverse_indices = np.unique(
        _ScaledVectors(shard["vector"]).units, axis=0, return_inverse=True
    )
    order = np.random.default_rng(settings.seed).permutation(len(unique_vectors))
    edges = build_edges(
        unique_vectors[order], settings.degree, settings.build_width, settings.alpha
    )
    nodes = np.argsort(order)[inverse_indices.ravel()]
    return {"node": pa.array(nodes, pa.int32()), "edges": from_matrix(edges[nodes])}


def _brute_force_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    return _top_k_by_cosine(points, queries, width)


def _search_graph(
    block: pa.Table,
    shard: pa.Table,
    count: int,
    width: int,
    propose: CandidateGenerator,
) -> pa.Table:
    """Rerank the rows of the candidate nodes by exact cosine and return the top ``count`` per query."""
    shard = shard.sort_by([("node", "ascending"), ("vec_id", "ascending")])
    vec_ids = shard["vec_id"].to_numpy()
    query_ids = block["query_id"].to_numpy()
    vectors = _ScaledVectors(shard["vector"])
    _, node_offsets, node_sizes = np.unique(
        shard["node"], return_index=True, return_counts=True
    )
    points = vectors.units[node_offsets]
    edges = to_padded_matrix(shard["edges"])[node_offsets]
    dim = vectors.units.shape[1]
    queries = _ScaledVectors(block["vector"], dim)

    def search_batch(start: int) -> pa.Table:
        candidates = propose(
            points, edges, queries.units[start : start + QUERIES_PER_STEP, :dim], width
        )
        nodes = candidates[candidates != NO_NODE]
        # Only a node's first count + 1 rows can reach the top k. The extra row allows for the query itself.
        sizes = np.minimum(node_sizes[nodes], count + 1)
        query_idx = np.repeat(start + (candidates != NO_NODE).nonzero()[0], sizes)
        row_idx = expand_ranges(node_offsets[nodes], sizes)
        not_self = query_ids[query_idx] != vec_ids[row_idx]
        query_idx = query_idx[not_self]
        row_idx = row_idx[not_self]
        dot_products = (queries.values[query_idx, :dim] * vectors.values[row_idx]).sum(
            axis=1
        )
        scores = dot_products / (queries.norms[query_idx] * vectors.norms[row_idx])
        order = np.lexsort((vec_ids[row_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < count
        ]
        columns = [query_ids[query_idx[top_k]], vec_ids[row_idx[top_k]], scores[top_k]]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    return pa.concat_tables(map(search_batch, range(0, len(block), QUERIES_PER_STEP)))

"""A cover tree over one shard's integer vectors, for maximum inner product search within a score range.

An extra coordinate gives all vectors the same norm (Bachrach et al., "Speeding Up the Xbox Recommender
System Using a Euclidean Transformation for Inner-Product Spaces", 2014). On that sphere a node's covering
radius is an angle, which gives lower and upper bounds on a query's inner product with any point in its subtree.

A node at level n covers its points within ``BASE ** n``. Its children cover them within the next smaller
radius, their centres are separated by more than that radius, and the first child shares the parent's centre.
See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006).
"""

import heapq
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

BASE = 1.3
# Nodes with at most LEAVES_PER_NODE points are not split. Children below MIN_NODE_SIZE are not worth bounding.
LEAVES_PER_NODE = 32
MIN_NODE_SIZE = 8
MIN_RADIUS = 1e-5
CENTRES_PER_STEP = 64
LEAVES_PER_STEP = 512
# Angle and cosine bounds are widened by this tolerance so that rounding errors never prune a valid point.
DISTANCE_TOLERANCE = 1e-6

NO_SCORE = np.iinfo(np.int64).min

# Maps query indices and point indices to a boolean mask of the pairs that may be returned.
CandidateFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


class TreeNodes(NamedTuple):
    """Per-node arrays of ``centre`` point index, ``parent`` node and covering ``radius``. Node 0 is the root."""

    centre: np.ndarray
    parent: np.ndarray
    radius: np.ndarray


def build_tree_nodes(points: np.ndarray) -> tuple[TreeNodes, np.ndarray]:
    """Build a tree over at least one point. Return its nodes and, per point, the node that holds it as a leaf."""
    scaled = points / _max_norm(points)
    unit_vectors = np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
    nodes = []
    point_to_node = np.zeros(len(points), np.int32)
    stack = [(np.arange(len(points)), -1, math.inf)]
    while stack:
        members, parent, level = stack.pop()
        radius = np.linalg.norm(
            unit_vectors[members] - unit_vectors[members[0]], axis=1
        ).max()
        point_to_node[members] = node = len(nodes)
        nodes.append((members[0], parent, radius))
        if len(members) > LEAVES_PER_NODE and radius > MIN_RADIUS:
            child_level = min(level, math.ceil(math.log(radius, BASE))) - 1
            balls = _greedy_ball_cover(unit_vectors, members, BASE**child_level)
            stack += [
                (ball, node, child_level)
                for ball in balls
                if len(ball) >= MIN_NODE_SIZE
            ]
    return TreeNodes(*map(np.array, zip(*nodes))), point_to_node


def _greedy_ball_cover(
    unit_vectors: np.ndarray, members: np.ndarray, radius: float
) -> Iterator[np.ndarray]:
    """Yield disjoint balls of members, each centred on the first uncovered member, which is listed first."""
    while len(members):
        within_radius = (
            unit_vectors[members[:CENTRES_PER_STEP]] @ unit_vectors[members].T
            >= 1 - radius**2 / 2
        )
        np.fill_diagonal(within_radius, True)
        uncovered = np.ones(len(members), bool)
        for centre, in_ball in enumerate(within_radius):
            if uncovered[centre]:
                yield members[in_ball & uncovered]
                uncovered &= ~in_ball
        members = members[uncovered]


def _max_norm(vectors: np.ndarray) -> float:
    return np.linalg.norm(vectors, axis=1).max(initial=1.0)


def _group_indices_by_owner(owners: np.ndarray, count: int) -> list[np.ndarray]:
    order = np.argsort(owners, kind="stable")
    return np.split(order, np.searchsorted(owners[order], np.arange(count)))[1:]


class TopKResults:
    """Running top-k ``points`` and ``scores`` per query. ``floors`` is the minimum score a candidate needs.

    Empty slots hold ``NO_SCORE``. ``verified`` counts the exact inner products computed.
    """

    def __init__(self, min_scores: np.ndarray, count: int):
        self.floors, self.verified = min_scores.copy(), 0
        self.scores = np.full((len(min_scores), count), NO_SCORE)
        self.points = np.zeros((len(min_scores), count), np.int64)

    def offer(
        self,
        queries: np.ndarray,
        points: np.ndarray,
        scores: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        """Merge the scores selected by ``mask`` into the top k. Ties go to the lower point index."""
        self.verified += scores.size
        mask = mask & (scores >= self.floors[queries, None])
        has_candidates = mask.any(axis=1)
        queries = queries[has_candidates]
        new_scores = np.where(mask[has_candidates], scores[has_candidates], NO_SCORE)
        scores = np.hstack([self.scores[queries], new_scores])
        points = np.hstack(
            [self.points[queries], np.broadcast_to(points, new_scores.shape)]
        )
        top_k = np.lexsort((points, ~scores))[:, : self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, top_k, axis=1)
        self.points[queries] = np.take_along_axis(points, top_k, axis=1)
        self.floors[queries] = np.maximum(
            self.floors[queries], self.scores[queries, -1]
        )


class CoverTree:
    """A searchable cover tree, constructed from points and their ``build_tree_nodes`` output."""

    def __init__(self, points: np.ndarray, nodes: TreeNodes, point_to_node: np.ndarray):
        self.points = points
        self.length = _max_norm(points)
        self.centres = points[nodes.centre] / self.length
        self.angles = (
            2 * np.arcsin(np.minimum(nodes.radius / 2, 1)) + DISTANCE_TOLERANCE
        )
        self.children = _group_indices_by_owner(nodes.parent, len(nodes.parent))
        self.leaves = _group_indices_by_owner(point_to_node, len(nodes.parent))

    def bounds(
        self, queries: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each query's inner product with any point in each node's subtree."""
        norms = np.maximum(
            np.linalg.norm(queries, axis=1, keepdims=True), DISTANCE_TOLERANCE
        )
        angles = np.arccos(np.clip(queries @ self.centres[nodes].T / norms, -1, 1))
        min_cosines = (
            np.cos(np.minimum(angles + self.angles[nodes], np.pi)) - DISTANCE_TOLERANCE
        )
        max_cosines = (
            np.cos(np.maximum(angles - self.angles[nodes], 0)) + DISTANCE_TOLERANCE
        )
        return norms * self.length * min_cosines, norms * self.length * max_cosines

    def search(
        self,
        queries: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        candidate_filter: CandidateFilter,
        count: int,
    ) -> TopKResults:
        """Return each query's top ``count`` points that pass the filter and score between ``low`` and ``high``.

        Queries share one best-first traversal, which expands the node with the highest upper bound for any of
        them. Each query prunes nodes outside its score range, and its minimum score rises as its top k fills.
        """
        # Doubles multiply much faster than integers, and are just as exact below 2 ** 53.
        dtype = float if _max_norm(queries) * self.length < 2**52 else np.int64
        queries = queries.astype(dtype)
        results = TopKResults(low, count)
        queue = [(0.0, 0, np.arange(len(queries)), high)]
        while queue:
            _, node, active_queries, node_bounds = heapq.heappop(queue)
            if not len(
                active_queries := active_queries[
                    node_bounds >= results.floors[active_queries]
                ]
            ):
                continue
            vectors = queries[active_queries]
            max_scores = high[active_queries, None]
            children = self.children[node]
            for start in range(0, len(self.leaves[node]), LEAVES_PER_STEP):
                leaves = self.leaves[node][start : start + LEAVES_PER_STEP]
                scores = (vectors @ self.points[leaves].T.astype(dtype)).astype(
                    np.int64
                )
                results.offer(
                    active_queries,
                    leaves,
                    scores,
                    (scores <= max_scores) & candidate_filter(active_queries, leaves),
                )
            if not len(children):
                continue
            lower_bounds, upper_bounds = self.bounds(vectors, children)
            capped_bounds = np.minimum(upper_bounds, max_scores)
            in_range = (lower_bounds <= max_scores) & (
                capped_bounds >= results.floors[active_queries, None]
            )
            for child_idx in np.flatnonzero(in_range.any(axis=0)):
                query_mask = in_range[:, child_idx]
                node_bounds = capped_bounds[query_mask, child_idx]
                heapq.heappush(
                    queue,
                    (
                        -node_bounds.max(),
                        children[child_idx],
                        active_queries[query_mask],
                        node_bounds,
                    ),
                )
        return results

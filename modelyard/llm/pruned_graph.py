"""Build and beam-search a robustly pruned nearest-neighbour graph over the unit vectors of one shard.

To insert a node, the current graph is searched for it and the expanded nodes become its candidate neighbours.
Pruning keeps the nearest candidate, drops those that are ``alpha`` times closer to it than to the new node,
and repeats, so that edges point in diverse directions. See Subramanya et al., "DiskANN" (2019). Nodes are
inserted in batches of doubling size, as in Manohar et al., "ParlayANN" (2024), so each step is vectorised.

Edges are stored as a matrix with one adjacency list per row, padded with ``NO_NODE``. Distances are squared.
"""

import numpy as np

from modelyard.functions.batches import find_run_starts

NO_NODE = -1
# Every search starts from the first nodes. With a single entry point it could get stuck in a tight cluster.
ENTRY_NODES = 32
MAX_BATCH_SIZE = 128
PRUNE_BATCH_SIZE = 128

# A beam entry packs distance, node id and an "expanded" bit into one integer, so a plain sort orders the beam.
_EMPTY_ENTRY = np.iinfo(np.int64).max


def _encode_beam_entries(
    points: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    distances = _squared_distances(points.take(nodes, axis=0), queries)
    return distances.view(np.int32).astype(np.int64) << 32 | nodes << 1


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _squared_distances(
    candidate_vectors: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return np.maximum(2 - 2 * (candidate_vectors @ queries[:, :, None])[..., 0], 0)


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``width`` nearest nodes found for each query, and the nodes expanded during the search.

    Vectors must be float32. At each step, every active query expands the nearest unexpanded node in its beam.
    """
    active = np.arange(len(queries))
    beams = np.full((len(queries), width), _EMPTY_ENTRY)
    expanded = []
    seen = np.zeros((len(queries), len(edges) + 1), bool)
    seen[:, NO_NODE] = True
    frontier = np.tile(np.arange(min(ENTRY_NODES, len(edges))), (len(queries), 1))
    while len(active):
        flat_indices = active[:, None] * seen.shape[1] + frontier
        new_entries = np.where(
            seen.take(flat_indices),
            _EMPTY_ENTRY,
            _encode_beam_entries(points, queries[active], frontier),
        )
        seen.put(flat_indices, True)
        beams[active] = merged = np.sort(np.hstack([beams[active], new_entries]))[
            :, :width
        ]
        unexpanded = merged & 1 == 0
        has_unexpanded = unexpanded.any(axis=1)
        active = active[has_unexpanded]
        slots = unexpanded.argmax(axis=1)[has_unexpanded]
        beams[active, slots] |= 1
        expanded.append(np.full(len(queries), NO_NODE, np.int32))
        expanded[-1][active] = _decode_node_ids(beams[active, slots])
        frontier = edges[expanded[-1][active]]
    return _decode_node_ids(beams), np.column_stack(expanded)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select at most ``degree`` neighbours for each node from its distinct ``candidates``.

    A strict pass runs first and an ``alpha``-relaxed pass fills the rest, so near duplicates cannot take every slot.
    """
    entries = np.sort(
        np.where(
            candidates == NO_NODE,
            _EMPTY_ENTRY,
            _encode_beam_entries(points, points[nodes], candidates),
        )
    )
    candidates = _decode_node_ids(
        entries[:, : (candidates != NO_NODE).sum(axis=1).max(initial=1)]
    )
    vectors = points.take(candidates, axis=0)
    dist_to_node = _squared_distances(vectors, points[nodes])
    pairwise_dist = 2 - 2 * vectors @ vectors.mT
    dist_to_selected = np.where(candidates == NO_NODE, -1, np.inf).astype(np.float32)
    selected = np.full((len(nodes), degree), NO_NODE, np.int32)
    counts = np.zeros(len(nodes), np.int64)
    for factor in (1.0, alpha**2):
        while True:
            eligible = factor * dist_to_selected > dist_to_node
            if not len(
                rows := np.flatnonzero(eligible.any(axis=1) & (counts < degree))
            ):
                break
            nearest = eligible.argmax(axis=1)[rows]
            selected[rows, counts[rows]] = candidates[rows, nearest]
            counts[rows] += 1
            dist_to_selected[rows] = np.minimum(
                dist_to_selected[rows], pairwise_dist[rows, nearest]
            )
            dist_to_selected[rows, nearest] = -1
    return selected


def build_edges(
    points: np.ndarray, degree: int, width: int, alpha: float
) -> np.ndarray:
    """Build adjacency lists for randomly ordered points: up to ``degree`` pruned edges, plus one to the next node.

    The next-node edges form a ring that keeps every node reachable regardless of pruning.
    """
    # Allocate 50% spare capacity so that not every reverse edge triggers another prune.
    edges = np.full((len(points), degree + degree // 2), NO_NODE, np.int32)

    def prune(nodes: np.ndarray, candidates: np.ndarray) -> None:
        by_length = np.argsort((candidates != NO_NODE).sum(axis=1))
        edges[nodes] = NO_NODE
        for start in range(0, len(nodes), PRUNE_BATCH_SIZE):
            rows = by_length[start : start + PRUNE_BATCH_SIZE]
            edges[nodes[rows], :degree] = robust_prune(
                points, nodes[rows], candidates[rows], degree, alpha
            )

    n_inserted = 1
    while n_inserted < len(points):
        batch = np.arange(
            n_inserted, min(2 * n_inserted, n_inserted + MAX_BATCH_SIZE, len(points))
        )
        prune(batch, beam_search(points, edges[:n_inserted], points[batch], width)[1])
        targets, adjacency = _add_reverse_edges(edges, batch)
        overfull = adjacency[:, edges.shape[1]] != NO_NODE
        edges[targets] = adjacency[:, : edges.shape[1]]
        prune(targets[overfull], adjacency[overfull])
        n_inserted += len(batch)
    overfull = np.flatnonzero((edges != NO_NODE).sum(axis=1) > degree)
    prune(overfull, edges[overfull])
    return np.column_stack(
        [edges[:, :degree], np.roll(np.arange(len(points), dtype=np.int32), -1)]
    )


def _add_reverse_edges(
    edges: np.ndarray, batch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's target nodes and their adjacency lists, with reverse edges added and padding last."""
    rows, slots = np.nonzero(edges[batch] != NO_NODE)
    order = np.argsort(edges[batch[rows], slots], kind="stable")
    sources = batch[rows[order]]
    targets = edges[batch[rows], slots][order]
    starts = find_run_starts(targets)
    target_rows = np.searchsorted(targets[starts], targets)
    positions = np.arange(len(targets)) - starts[target_rows]
    incoming = np.full((len(starts), positions.max() + 1), NO_NODE, np.int32)
    incoming[target_rows, positions] = sources
    return targets[starts], -np.sort(-np.hstack([edges[targets[starts]], incoming]))

"""The sigmoid function, and logistic regression on examples that Spark has aggregated into a sparse matrix."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

MAX_NEWTON_STEPS = 100
ROWS_PER_BLOCK = 512
FEATURES_PER_ROUND = 128
CELLS_PER_STEP = 500_000


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def stacked(cls, matrices: Iterable["SparseMatrix"], width: int) -> "SparseMatrix":
        """Stack matrices vertically, using 32-bit indices and values to halve memory usage."""
        rows, columns, values, n_rows = bytearray(), bytearray(), bytearray(), 0
        for matrix in matrices:
            rows += (matrix.rows + n_rows).astype(np.int32).tobytes()
            columns += matrix.columns.astype(np.int32).tobytes()
            values += matrix.values.astype(np.float32).tobytes()
            n_rows += matrix.shape[0]
        coords = (np.frombuffer(buffer, np.int32) for buffer in (rows, columns))
        return cls(*coords, np.frombuffer(values, np.float32), (n_rows, width))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the sum of the rows, weighted by ``row_weights``."""
        total = np.zeros(self.shape[1])
        for start in range(0, len(self.rows), CELLS_PER_STEP):
            chunk = slice(start, start + CELLS_PER_STEP)
            total += np.bincount(
                self.columns[chunk],
                self.values[chunk] * row_weights[self.rows[chunk]],
                len(total),
            )
        return total

    def only(self, column_mask: np.ndarray) -> "SparseMatrix":
        """Return the submatrix of the columns selected by a boolean mask."""
        entry_mask = column_mask[self.columns]
        column_map = column_mask.cumsum() - 1
        shape = (self.shape[0], int(column_mask.sum()))
        return SparseMatrix(
            self.rows[entry_mask],
            column_map[self.columns[entry_mask]],
            self.values[entry_mask],
            shape,
        )

    def blocks(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Split the matrix into dense blocks of rows with similar nonzero counts.

        Returns each block's row indices, column indices and transposed values. Most use very few columns.
        """
        rows_by_nnz = np.bincount(self.rows, minlength=self.shape[0]).argsort(
            kind="stable"
        )
        block_ids = (rows_by_nnz.argsort() // ROWS_PER_BLOCK)[self.rows]
        dense_blocks = []
        for entry_mask in (block_ids == block_id for block_id in np.unique(block_ids)):
            rows, row_idx = np.unique(self.rows[entry_mask], return_inverse=True)
            columns, column_idx = np.unique(
                self.columns[entry_mask], return_inverse=True
            )
            block = np.zeros((len(columns), len(rows)), np.float32)
            block[column_idx, row_idx] = self.values[entry_mask]
            dense_blocks.append((rows, columns, block))
        return dense_blocks


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    counts: np.ndarray,
    n_nonnegative: int,
    l1: float,
    l2: float,
) -> np.ndarray:
    """Fit logistic regression weights, where ``counts`` is the number of examples each row represents.

    The first ``n_nonnegative`` features can only favour label 1: their weights are constrained to be
    non-negative and have the L1 penalty ``l1``, which leaves most at zero. All weights have the ridge
    penalty ``l2``.

    Only a working set of features is optimised. Features with a negative gradient are added to it, steepest
    first, until none remain. The cost therefore depends mostly on the number of useful features.
    """
    weights = np.zeros(features.shape[1])
    is_bounded = np.arange(features.shape[1]) < n_nonnegative
    working_set = ~is_bounded
    while True:
        submatrix = features.only(working_set)
        weights[working_set] = _projected_newton(
            submatrix,
            labels,
            counts,
            is_bounded[working_set],
            weights[working_set],
            l1,
            l2,
        )
        gradient = (
            features.weighted_sum(
                counts * (sigmoid(submatrix.times(weights[working_set])) - labels)
            )
            + l1
        )
        if not len(candidates := np.flatnonzero(~working_set & (gradient < 0))):
            return weights
        working_set[
            candidates[
                np.argsort(gradient[candidates], kind="stable")[:FEATURES_PER_ROUND]
            ]
        ] = True


def _projected_newton(
    features: SparseMatrix,
    labels: np.ndarray,
    counts: np.ndarray,
    is_bounded: np.ndarray,
    weights: np.ndarray,
    l1: float,
    l2: float,
) -> np.ndarray:
    """Minimise the loss from the initial ``weights``, using projected Newton steps with backtracking."""
    blocks = features.blocks()

    def loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        penalty = l1 * weights[is_bounded].sum() + l2 * weights @ weights / 2
        return counts @ (np.logaddexp(0, logits) - labels * logits) + penalty

    def hessian(curvatures: np.ndarray, is_free: np.ndarray) -> np.ndarray:
        total = l2 * np.eye(is_free.sum())
        column_map = is_free.cumsum() - 1
        for rows, columns, block in blocks:
            free_idx = column_map[columns[is_free[columns]]]
            scaled = block[is_free[columns]] * np.sqrt(curvatures[rows])
            total[np.ix_(free_idx, free_idx)] += scaled @ scaled.T
        return total

    for _ in range(MAX_NEWTON_STEPS):
        probs = sigmoid(features.times(weights))
        gradient = (
            features.weighted_sum(counts * (probs - labels))
            + l1 * is_bounded
            + l2 * weights
        )
        is_free, step = ~is_bounded | (weights > 1e-3) | (gradient < 0), weights.copy()
        step[is_free] = np.linalg.solve(
            hessian(counts * probs * (1 - probs), is_free), gradient[is_free]
        )
        trials = (
            np.maximum(weights - step / 2**n_halvings, np.where(is_bounded, 0, -np.inf))
            for n_halvings in range(20)
        )
        loss_threshold = loss(weights) * (1 - 1e-7)
        if (
            new_weights := next(
                (trial for trial in trials if loss(trial) < loss_threshold), None
            )
        ) is None:
            break
        weights = new_weights
    return weights

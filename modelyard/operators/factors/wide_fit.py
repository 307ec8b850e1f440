"""Matrix factorisation for a wide table with one row per customer and a few product columns.

A customer's optimal weights are a linear function of their scores, shared by all customers with the same
missingness pattern. Per-pattern second moments are therefore sufficient for every ALS iteration, and the
table is scanned only twice: once to aggregate the moments and once to compute each customer's weights.
"""

import logging
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    get,
    lit,
)

from modelyard.functions.batches import from_matrix, to_matrix
from modelyard.functions.numeric import finite
from modelyard.operators.factors.model import FactorModel
from modelyard.operators.factors.sparse_fit import fit_factors
from modelyard.operators.moments import (
    MAX_PATTERN_COLUMNS,
    PatternMoments,
    pattern_moments,
    with_ones,
)
from modelyard.operators.score_tables import unpivot_scores
from modelyard.sources.folders import materialise

log = logging.getLogger(__name__)


def fit_wide_factors(
    scores: DataFrame,
    key: str,
    products: Sequence[str],
    rank: int = 100,
    penalty: float = 0.1,
    tolerance: float = 1e-3,
    max_sweeps: int = 100,
    max_pattern_columns: int = MAX_PATTERN_COLUMNS,
) -> FactorModel:
    """Fit a factor model to one row of scores per ``key``, logging the loss at each iteration.

    The effective rank is at most the number of products, so any extra factors are zero. Fitting stops when
    the relative change in the product factors is within ``tolerance``, and logs a warning if it reaches
    ``max_sweeps`` first. Moments are stored per missingness pattern, so a table with more than
    ``max_pattern_columns`` products is unpivoted and passed to ``fit_factors``, which minimises the same
    objective. The two solvers stop at slightly different points, which mostly affects unobserved cells.
    """
    if rank < 1 or penalty <= 0 or max_sweeps < 1:
        raise ValueError("rank, penalty and max_sweeps must be positive")
    if len(products) > max_pattern_columns:
        ratings = unpivot_scores(scores, [key], products).toDF(
            "user_id", "item_id", "rating"
        )
        return fit_factors(materialise(ratings), rank, penalty, tolerance, max_sweeps)

    score_cols = [finite(product) for product in products]
    effective_rank = min(rank, len(products))
    num_products = len(products)
    factors, offsets = _fit_products(
        pattern_moments(scores, score_cols),
        effective_rank,
        penalty,
        tolerance,
        max_sweeps,
    )
    global_bias = float(offsets.mean())

    @arrow_udf("array<double>")
    def compute_customer_weights(vectors: pa.Array) -> pa.Array:
        residuals = to_matrix(vectors, num_products) - offsets
        observed = ~np.isnan(residuals)
        bitmasks = observed @ (1 << np.arange(num_products))
        _, first_indices, pattern_indices = np.unique(
            bitmasks, return_index=True, return_inverse=True
        )
        solvers = _customer_solvers(observed[first_indices], factors, penalty)
        return from_matrix(
            np.einsum("nkc,nc->nk", solvers[pattern_indices], np.nan_to_num(residuals))
        )

    padded_factors = concat(
        F.slice("weights", 1, effective_rank),
        array_repeat(lit(0.0), rank - effective_rank),
    )
    weights_df = scores.filter(coalesce(*score_cols).isNotNull()).select(
        col(key).alias("user_id"),
        compute_customer_weights(array(*score_cols).cast("array<double>")).alias(
            "weights"
        ),
    )
    users = materialise(weights_df).select(
        "user_id",
        padded_factors.alias("factors"),
        get("weights", effective_rank).alias("bias"),
    )
    items = pa.table(
        {
            "item_id": list(products),
            "factors": from_matrix(
                np.pad(factors, ((0, 0), (0, rank - effective_rank)))
            ),
            "bias": offsets - global_bias,
        }
    )
    return FactorModel(users, scores.sparkSession.createDataFrame(items), global_bias)


def _customer_solvers(
    observed: np.ndarray, factors: np.ndarray, penalty: float
) -> np.ndarray:
    """Return one matrix per pattern that maps a customer's residual scores to their factors and bias."""
    designs = observed[:, :, None] * with_ones(factors)
    return np.linalg.solve(
        designs.mT @ designs + penalty * np.eye(designs.shape[2]), designs.mT
    )


def _fit_products(
    moments: PatternMoments,
    rank: int,
    penalty: float,
    tolerance: float,
    max_sweeps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the product factors and offsets, where each offset is the product bias plus the global bias."""
    counts = moments.sums[:, -1, -1] @ moments.observed
    totals = moments.sums[:, :-1, -1].sum(axis=0)
    if not counts.any():
        return np.zeros((len(counts), rank)), np.zeros(len(counts))
    offsets = np.where(
        counts > 0, totals / np.maximum(counts, 1), totals.sum() / counts.sum()
    )
    residuals = moments.observed[:, :, None] * _centering_matrix(offsets)
    factors = _balanced_factors(
        (residuals @ moments.sums @ residuals.mT).sum(axis=0), rank
    )
    for sweep in range(1, max_sweeps + 1):
        customer_maps = _customer_solvers(
            moments.observed, factors, penalty
        ) @ _centering_matrix(offsets)
        previous_gram = factors @ factors.T
        factors, offsets, loss = _refit_products(
            moments, customer_maps, offsets.mean(), penalty
        )
        log.info("sweep %d: squared error %.6g", sweep, loss)
        if np.linalg.norm(
            factors @ factors.T - previous_gram
        ) <= tolerance * np.linalg.norm(previous_gram):
            break
    else:
        log.warning("the factors had not settled after %d sweeps", max_sweeps)
    return factors, offsets


def _centering_matrix(offsets: np.ndarray) -> np.ndarray:
    """Return the linear map from a customer's (*scores, 1) to their scores minus the offsets."""
    return np.column_stack([np.eye(len(offsets)), -offsets])


def _refit_products(
    moments: PatternMoments,
    customer_maps: np.ndarray,
    global_bias: float,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Ridge-regress each product on its customers' factors; return new factors, offsets and squared error.

    ``customer_maps`` maps (*scores, 1) to (*factors, bias) for each pattern. The regression inputs and
    targets are also linear maps of that vector, so their cross products can be computed from ``moments``.
    """
    observed, sums = moments.observed, moments.sums
    num_products = observed.shape[1]
    rank = customer_maps.shape[1] - 1
    biases = customer_maps[:, rank:]
    targets = _centering_matrix(np.full(num_products, global_bias)) - biases
    inputs = customer_maps.copy()
    inputs[:, rank] = np.eye(num_products + 1)[-1]

    input_sums = inputs @ sums
    grams = input_sums @ inputs.mT
    cross_products = np.einsum("pc,pkc->ck", observed, input_sums @ targets.mT)
    normal_matrices = np.tensordot(observed.T, grams, 1) + penalty * np.eye(rank + 1)
    coefficients = np.linalg.solve(normal_matrices, cross_products[..., None])[..., 0]
    sum_of_squares = np.einsum("pc,pcd,pcd->", observed, targets @ sums, targets)
    loss = (
        sum_of_squares
        - (coefficients * (cross_products + penalty * coefficients)).sum()
    )

    # The global bias is not regularised, so absorb the mean customer bias into it.
    mean_bias = (biases[:, 0] * sums[:, -1]).sum() / sums[
        observed.any(axis=1), -1, -1
    ].sum()
    fitted_gram = (
        coefficients[:, :rank]
        @ grams.sum(axis=0)[:rank, :rank]
        @ coefficients[:, :rank].T
    )
    return (
        _balanced_factors(fitted_gram, rank),
        global_bias + mean_bias + coefficients[:, rank],
        loss,
    )


def _balanced_factors(gram: np.ndarray, rank: int) -> np.ndarray:
    """Derive product factors from a Gram matrix, scaled so customer and product factors have equal L2 penalty."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return (eigenvectors * np.maximum(eigenvalues, 0) ** 0.25)[:, ::-1][:, :rank]

"""Match images to text prompts by embedding similarity."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    collect_list,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    pmod,
    size,
)

from modelyard.functions.arrays import all_finite, indices
from modelyard.functions.batches import to_matrix
from modelyard.operators.ordering import order_by_score_desc, top_n_per_key
from modelyard.operators.skew import apply_in_slices
from modelyard.sources.folders import materialise

PROMPTS_PER_PAGE = 4096
PAIRS_PER_SLICE = 1_000_000
PAIR_SCHEMA = "image_id long, prompt_id long, cosine double, prob double"


def filter_valid_embeddings(df: DataFrame, width: int) -> DataFrame:
    """Keep rows whose ``embedding`` is a finite, non-zero vector of length ``width``."""
    is_nonzero = (array_max("embedding") != 0) | (array_min("embedding") != 0)
    return df.filter(
        (size("embedding") == width) & all_finite("embedding") & is_nonzero
    )


def match_prompts(
    images: DataFrame,
    prompts: DataFrame,
    width: int,
    sharpness: float = 100.0,
    prompts_per_page: int = PROMPTS_PER_PAGE,
) -> DataFrame:
    """Compute the ``cosine`` similarity and ``prob`` for every (``image_id``, ``prompt_id``) pair.

    ``prob`` is the softmax of ``sharpness * cosine`` over all prompts. Prompts act as class labels and are
    usually few: if they fit in one page, they are broadcast and no shuffle is needed. Otherwise they are
    scored page by page in two passes. The first pass computes each image's softmax normaliser, which avoids
    materialising the pairs.
    """
    images = images.select("image_id", "embedding")
    prompts = prompts.select("prompt_id", "embedding")
    first_page = prompts.limit(prompts_per_page + 1).toArrow()
    slice_size = max(1, PAIRS_PER_SLICE // max(len(first_page), 1))
    if len(first_page) <= prompts_per_page:

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), slice_size):
                    yield from _score_pairs(
                        batch.slice(start, slice_size), first_page, width, sharpness
                    ).to_batches()

        return images.mapInArrow(score_partition, PAIR_SCHEMA)

    page_count = math.ceil(prompts.count() / prompts_per_page)
    paged_prompts = prompts.withColumn(
        "page", pmod(F.hash("prompt_id"), lit(page_count))
    )

    def apply_per_page(
        df: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        replicated = df.withColumn("page", explode(indices(page_count)))
        score_fn = partial(func, width=width, sharpness=sharpness)
        return apply_in_slices(
            replicated,
            paged_prompts,
            ["page"],
            ["image_id"],
            slice_size,
            score_fn,
            schema,
        )

    page_normalisers = apply_per_page(
        images, _compute_page_logsumexp, "image_id long, log_mass double"
    )
    log_sums = collect_list("log_mass")
    logsumexp = aggregate(
        log_sums,
        lit(-math.inf),
        lambda a, b: greatest(a, b) + log1p(exp(-F.abs(a - b))),
    )
    log_normalisers = materialise(
        page_normalisers.groupBy("image_id").agg(logsumexp.alias("log_mass"))
    )
    return apply_per_page(
        images.join(log_normalisers, "image_id"), _score_pairs, PAIR_SCHEMA
    )


def select_best_match_per_prompt(matches: DataFrame) -> DataFrame:
    """Return the match with the highest ``prob`` for each prompt, breaking ties by lowest ``image_id``."""
    return top_n_per_key(
        matches, ["prompt_id"], order_by_score_desc("prob", "image_id"), 1, "place"
    ).drop("place")


def _cosine_similarities(
    images: pa.RecordBatch | pa.Table, prompts: pa.Table, width: int
) -> np.ndarray:
    left, right = (
        to_matrix(table["embedding"], width).astype(float)
        for table in (images, prompts)
    )
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _compute_page_logsumexp(
    images: pa.Table, prompts: pa.Table, width: int, sharpness: float
) -> pa.Table:
    log_sums = np.logaddexp.reduce(
        sharpness * _cosine_similarities(images, prompts, width), axis=1
    )
    return pa.table(
        {"image_id": images["image_id"].cast(pa.int64()), "log_mass": log_sums}
    )


def _score_pairs(
    images: pa.RecordBatch | pa.Table, prompts: pa.Table, width: int, sharpness: float
) -> pa.Table:
    """Score all pairs. With multiple pages, ``images`` must include the ``log_mass`` across all of them."""
    cosines = _cosine_similarities(images, prompts, width)
    if "log_mass" in images.column_names:
        log_normalisers = images["log_mass"].to_numpy()
    else:
        log_normalisers = np.logaddexp.reduce(sharpness * cosines, axis=1)
    return pa.table(
        {
            "image_id": np.repeat(images["image_id"].to_numpy(), len(prompts)).astype(
                np.int64
            ),
            "prompt_id": np.tile(prompts["prompt_id"].to_numpy(), len(images)).astype(
                np.int64
            ),
            "cosine": cosines.ravel(),
            "prob": np.exp(sharpness * cosines - log_normalisers[:, None]).ravel(),
        }
    )

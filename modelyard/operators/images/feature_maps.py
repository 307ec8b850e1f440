"""Gram matrices and style and content losses from network activations (Gatys, Ecker and Bethge, 2016).

A feature map is a row of ``subject_id``, ``layer``, ``height``, ``width``, ``channels`` and ``activations``
in channels-last order. Rows with the same subject and layer are duplicates.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    first,
    least,
    size,
    struct,
    when,
)

from modelyard.functions.arrays import all_finite, squared_distance, total
from modelyard.functions.pixels import signed_to_uint8
from modelyard.operators.skew import salted_join
from modelyard.sources.folders import materialise

SHAPE_COLUMNS = ["height", "width", "channels"]
RENDERS_PER_SALT = 1000


def filter_valid_feature_maps(
    feature_maps: DataFrame, layers: Sequence[str]
) -> DataFrame:
    """Keep feature maps in ``layers`` with positive dimensions and finite activations that match their shape.

    Duplicates are not removed.
    """
    size_matches_shape = size("activations") == col("height").cast("double") * col(
        "width"
    ) * col("channels")
    return feature_maps.filter(
        col("layer").isin(list(layers))
        & (least(*SHAPE_COLUMNS) > 0)
        & size_matches_shape
        & all_finite("activations")
    )


def gram(activations: Column | str, channels: Column | str) -> Column:
    """Compute the channel-by-channel Gram matrix over all spatial positions, flattened in row-major order."""

    @arrow_udf("array<double>")
    def compute_gram(feature_maps: pa.Array, channel_counts: pa.Array) -> pa.Array:
        matrices = (
            feature_map.values.to_numpy().astype(float).reshape(-1, num_channels)
            for feature_map, num_channels in zip(
                feature_maps, channel_counts.to_numpy()
            )
        )
        return pa.array(
            [(matrix.T @ matrix).ravel() for matrix in matrices], pa.list_(pa.float64())
        )

    return compute_gram(activations, channels)


def compute_gram_matrices(feature_maps: DataFrame, layers: Sequence[str]) -> DataFrame:
    """Compute the ``gram`` of each valid feature map, deduplicating afterwards to avoid shuffling activations."""
    grams = filter_valid_feature_maps(feature_maps, layers).select(
        "subject_id", "layer", "channels", gram("activations", "channels").alias("gram")
    )
    return grams.dropDuplicates(["subject_id", "layer"])


def compute_style_content_scores(
    renders: DataFrame,
    feature_maps: DataFrame,
    style_layers: Sequence[str],
    content_layer: str,
    style_weight: float,
    content_weight: float,
) -> DataFrame:
    """Compute each render's (``image_id``) style loss against ``style_id`` and content loss against ``content_id``.

    Renders with a missing or shape-incompatible feature map in any layer are dropped.
    """
    shape = struct(*SHAPE_COLUMNS).alias("shape")
    style_features = filter_valid_feature_maps(feature_maps, style_layers).select(
        "subject_id", "layer", shape, gram("activations", "channels").alias("values")
    )
    content_features = filter_valid_feature_maps(feature_maps, [content_layer]).select(
        "subject_id", "layer", shape, "activations"
    )
    pivot_columns = [
        first(
            when(col("layer") == layer, struct("shape", "values")), ignorenulls=True
        ).alias(layer)
        for layer in [*style_layers, content_layer]
    ]
    subject_features = materialise(
        style_features.union(content_features).groupBy("subject_id").agg(*pivot_columns)
    )

    def select_features(join_key: str, layers: Sequence[str], alias: str) -> DataFrame:
        return subject_features.dropna(subset=list(layers)).select(
            col("subject_id").alias(join_key), struct(*layers).alias(alias)
        )

    joined = renders.join(
        select_features("image_id", [*style_layers, content_layer], "own"), "image_id"
    )
    for join_key, layers, alias in [
        ("style_id", style_layers, "style"),
        ("content_id", [content_layer], "photo"),
    ]:
        joined = salted_join(
            joined,
            select_features(join_key, layers, alias),
            [join_key],
            ["image_id"],
            "inner",
            RENDERS_PER_SALT,
            renders,
        )

    def layer_loss(layer: str) -> Column:
        height, width, channels = (
            col("own")[layer]["shape"][name] for name in SHAPE_COLUMNS
        )
        return (
            squared_distance(col("own")[layer]["values"], col("style")[layer]["values"])
            / (2.0 * height * width * channels) ** 2
        )

    render_content = col("own")[content_layer]
    target_content = col("photo")[content_layer]
    same_channels = (
        col("own")[layer]["shape"]["channels"]
        == col("style")[layer]["shape"]["channels"]
        for layer in style_layers
    )
    return (
        joined.filter(
            reduce(
                and_, same_channels, render_content["shape"] == target_content["shape"]
            )
        )
        .withColumn("layer_losses", array(*map(layer_loss, style_layers)))
        .select(
            "image_id",
            "layer_losses",
            total("layer_losses").alias("style_loss"),
            (
                squared_distance(render_content["values"], target_content["values"]) / 2
            ).alias("content_loss"),
        )
        .withColumn(
            "total_loss",
            style_weight * col("style_loss") + content_weight * col("content_loss"),
        )
    )


def decode_generator_outputs(feature_maps: DataFrame, layer: str) -> DataFrame:
    """Convert generator outputs to RGB images by mapping the first three channels from [-1, 1] to [0, 255]."""

    @arrow_udf("binary")
    def to_pixels(activations: pa.Array, channel_counts: pa.Array) -> pa.Array:
        rgb_arrays = (
            feature_map.values.to_numpy().reshape(-1, num_channels)[:, :3]
            for feature_map, num_channels in zip(activations, channel_counts.to_numpy())
        )
        return pa.array(
            [signed_to_uint8(values).tobytes() for values in rgb_arrays], pa.binary()
        )

    valid_maps = filter_valid_feature_maps(feature_maps, [layer]).filter(
        col("channels") >= 3
    )
    images = valid_maps.select(
        "subject_id",
        "height",
        "width",
        to_pixels("activations", "channels").alias("pixels"),
    )
    return images.dropDuplicates(["subject_id"])

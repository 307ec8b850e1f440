"""Batch inference with saved networks: style scoring from pixels and image generation from latent vectors."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    inline_outer,
    lit,
    size,
    struct,
    unhex,
    when,
)

from modelyard.functions.arrays import all_finite
from modelyard.operators.images import tensors
from modelyard.operators.images.feature_maps import compute_style_content_scores
from modelyard.operators.images.pictures import unpack_valid_images
from modelyard.operators.inference import SavedModel, array_input
from modelyard.operators.skew import broadcast_if_small, ensure_min_partitions
from modelyard.plans.images.encoders import (
    CONTENT_LAYER,
    CONTENT_WEIGHT,
    STYLE_LAYERS,
    STYLE_WEIGHT,
)
from modelyard.sources.folders import materialise, new_output_folder, store_table
from modelyard.sources.tables import read_table


@dataclass(frozen=True)
class StyleScoringConfig:
    """Style and content layers, loss weights and model input settings for style scoring."""

    style_layers: Sequence[str] = STYLE_LAYERS
    content_layer: str = CONTENT_LAYER
    style_weight: float = STYLE_WEIGHT
    content_weight: float = CONTENT_WEIGHT
    input_name: str = "picture"
    max_side: int = 600
    batch_size: int = 16

    @property
    def layers(self) -> list[str]:
        """The style layers followed by the content layer."""
        return [*self.style_layers, self.content_layer]


def extract_feature_maps(
    images: DataFrame,
    model: SavedModel,
    config: StyleScoringConfig = StyleScoringConfig(),
) -> DataFrame:
    """Return one feature map per valid image and layer, using a single forward pass."""
    inputs = {config.input_name: tensors.image_input(config.max_side)}
    outputs = dict.fromkeys(config.layers, tensors.FEATURE_MAP_OUTPUT)
    layer_maps = zip(outputs, model.predict(inputs, outputs, config.batch_size))
    maps_array = array(
        *[
            struct(lit(layer).alias("layer"), column.alias("map"))
            for layer, column in layer_maps
        ]
    )
    with_maps = images.select(
        col("image_id").alias("subject_id"), maps_array.alias("maps")
    )
    # Use inline_outer so that Spark does not infer a filter on the maps, which would run the model twice.
    return with_maps.select("subject_id", inline_outer("maps")).select(
        "subject_id", "layer", "map.*"
    )


def score_renders(
    images: DataFrame,
    model: SavedModel,
    output_dir: str,
    config: StyleScoringConfig = StyleScoringConfig(),
) -> DataFrame:
    """Write the feature ``maps`` of the renders and their style and content images, then the render ``scores``.

    Inference runs once per image, however many renders reference it. Unreferenced images are skipped.
    """
    renders = images.filter(col("folder") == "render").select(
        "image_id", "style_id", "content_id"
    )
    required_ids = materialise(
        renders.select(explode(array(*renders.columns)).alias("image_id")).distinct()
    )
    required_images = unpack_valid_images(ensure_min_partitions(images)).join(
        broadcast_if_small(required_ids), "image_id", "left_semi"
    )
    feature_maps = store_table(
        extract_feature_maps(required_images, model, config), f"{output_dir}/maps"
    )

    # A layer may be used for both style and content, so give each use its own alias before comparing maps.
    aliases = [f"role_{index}" for index in range(len(config.layers))]
    alias_exprs = [
        when(col("layer") == layer, alias)
        for layer, alias in zip(config.layers, aliases)
    ]
    aliased_maps = feature_maps.withColumn(
        "layer", explode(array_compact(array(*alias_exprs)))
    )
    weights = config.style_weight, config.content_weight
    scores = compute_style_content_scores(
        renders, aliased_maps, aliases[:-1], aliases[-1], *weights
    )
    return store_table(scores, f"{output_dir}/scores")


def generate_images(
    latents: DataFrame,
    generator: SavedModel,
    output_dir: str,
    width: int = 64,
    batch_size: int = 64,
    input_name: str = "latent",
    output_name: str = "picture",
) -> DataFrame:
    """Run the generator on the ``embedding`` of each ``vec_id`` and write the resulting ``images``.

    Vectors that do not have exactly ``width`` finite values are skipped. The generator returns values in
    [-1, 1] with shape (rows, columns, RGB channels), which are quantised to bytes inside the task.
    """
    valid_latents = ensure_min_partitions(latents).filter(
        (size("embedding") == width) & all_finite("embedding")
    )
    inputs = {input_name: array_input("embedding", width)}
    outputs = {output_name: tensors.GENERATED_IMAGE_OUTPUT}
    (image,) = generator.predict(inputs, outputs, batch_size)
    generated = valid_latents.select("vec_id", image.alias("picture")).select(
        "vec_id", "picture.*"
    )
    return store_table(
        generated.withColumn("pixels", unhex("pixels")), f"{output_dir}/images"
    )


def style_score_from_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved convolution filters and score each render against its style image and source photo."""
    output_dir = new_output_folder(spark, "style_score_from_pixels")
    filters = read_table(spark, data_dir, "style_filters")
    model_path = tensors.export_conv_model(
        filters, StyleScoringConfig().layers, f"{output_dir}/model"
    )
    model = SavedModel.load(spark, model_path, tensors.open_filters)
    return score_renders(read_table(spark, data_dir, "images"), model, output_dir)

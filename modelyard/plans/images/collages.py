"""Generation of character-on-background collages, and text search over them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, transform

from modelyard.operators.images.collage import (
    CollageSettings,
    make_collages,
    paste_in_corners,
)
from modelyard.operators.images.inference import (
    ImageModel,
    compute_image_embeddings,
    export_dense_model,
    open_onnx,
    open_units,
)
from modelyard.operators.images.matching import filter_valid_embeddings
from modelyard.plans.images.editing import read_images, read_image_pixels
from modelyard.plans.images.encoders import (
    EMBEDDING_DIM,
    find_best_images,
    read_prompts,
)
from modelyard.sources.folders import new_output_folder, store_table
from modelyard.sources.tables import read_table

NOT_PLACED = -1


def generate_collages(
    backgrounds: DataFrame,
    characters: DataFrame,
    output_dir: str,
    count: int = 2000,
    scale: float = 0.3,
    seed: int = 0,
) -> DataFrame:
    """Write ``collages``, each with one random scaled character at a random position on a random background."""
    collages = make_collages(
        backgrounds, characters, CollageSettings(count, scale=scale, seed=seed)
    )
    layer_columns = [
        get("layers", 0)[name].alias(name)
        for name in ("character_id", "top_row", "left_column")
    ]
    return store_table(
        collages.select(
            "collage_no", "background_id", *layer_columns, "height", "width", "pixels"
        ),
        f"{output_dir}/collages",
    )


def generate_layered_collages(
    backgrounds: DataFrame,
    characters: DataFrame,
    output_dir: str,
    settings: CollageSettings,
) -> DataFrame:
    """Write multi-character ``collages``, with the sampled character IDs and positions as array columns.

    Skipped characters get position -1. ``settings.vary`` adds ``scales``, ``angles`` and ``flips`` columns.
    """
    augmentation_aliases = (
        {"scale": "scales", "angle": "angles", "flipped": "flips"}
        if settings.vary
        else {}
    )
    position_columns = [
        transform(
            f"layers.{name}", lambda position: coalesce(position, lit(NOT_PLACED))
        ).alias(f"{name}s")
        for name in ("top_row", "left_column")
    ]
    collages = make_collages(backgrounds, characters, settings).select(
        "collage_no",
        "background_id",
        col("layers.character_id").alias("character_ids"),
        *position_columns,
        *[
            col("layers.change")[field].alias(name)
            for field, name in augmentation_aliases.items()
        ],
        "height",
        "width",
        "pixels",
    )
    return store_table(collages, f"{output_dir}/collages")


def search_collages(
    collages: DataFrame,
    prompts: DataFrame,
    model_path: str,
    model_loader: Callable[[bytes], ImageModel] = open_onnx,
) -> DataFrame:
    """Return the collage with the highest match probability for each prompt, using a saved image encoder."""
    images = collages.select(
        col("collage_no").alias("image_id"),
        "height",
        "width",
        lit(3).alias("channels"),
        "pixels",
    )
    embeddings = filter_valid_embeddings(
        compute_image_embeddings(images, model_path, model_loader), EMBEDDING_DIM
    )
    best_matches = find_best_images(embeddings, prompts).withColumn(
        "collage_no", col("image_id").cast("int")
    )
    return best_matches.join(collages, "collage_no").select(
        "prompt_id", "prompt", "prob", *collages.columns
    )


def _read_backgrounds_and_characters(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_images(spark, data_dir, "background"), read_images(
        spark, data_dir, "character"
    )


def collage_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 2,000 collages, each a random background with one random, downscaled character."""
    return generate_collages(
        *_read_backgrounds_and_characters(spark, data_dir),
        new_output_folder(spark, "collage_generate"),
    )


def collage_layered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 2,000 collages of one to three distinct random characters on a random background."""
    output_dir = new_output_folder(spark, "collage_layered")
    settings = CollageSettings(layer_counts=(1, 2, 3))
    return generate_layered_collages(
        *_read_backgrounds_and_characters(spark, data_dir), output_dir, settings
    )


def collage_varied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 2,000 collages of one to three characters, each randomly downscaled, rotated and flipped."""
    output_dir = new_output_folder(spark, "collage_varied")
    settings = CollageSettings(layer_counts=(1, 2, 3), scale=0.5, vary=True)
    return generate_layered_collages(
        *_read_backgrounds_and_characters(spark, data_dir), output_dir, settings
    )


def overlay_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay every character on each corner of the first background, treating dark pixels as transparent."""
    backgrounds = read_images(spark, data_dir, "background")
    characters = read_image_pixels(spark, data_dir, "character")
    return paste_in_corners(backgrounds, characters).drop("channels")


def collage_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 2,000 collages and return the best match for each text prompt, using the saved image encoder."""
    output_dir = new_output_folder(spark, "collage_text_search")
    encoder_path = export_dense_model(
        read_table(spark, data_dir, "image_encoder"), f"{output_dir}/encoder"
    )
    collages = generate_collages(
        *_read_backgrounds_and_characters(spark, data_dir), output_dir
    )
    return search_collages(
        collages, read_prompts(spark, data_dir), encoder_path, open_units
    )

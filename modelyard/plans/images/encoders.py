"""Image model inference and post-processing of pretrained encoder outputs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, size

from modelyard.functions.numeric import is_finite
from modelyard.operators import metrics
from modelyard.operators.images import feature_maps
from modelyard.operators.images.inference import (
    ImageModel,
    compute_image_embeddings,
    open_onnx,
)
from modelyard.operators.images.matching import (
    select_best_match_per_prompt,
    match_prompts,
    filter_valid_embeddings,
)
from modelyard.operators.skew import broadcast_if_small
from modelyard.sources.folders import materialise, new_output_folder, store_table
from modelyard.sources.tables import read_table

EMBEDDING_DIM = 32
MAX_BROADCAST_PROMPTS = 50_000

STYLE_LAYERS = ("style_1", "style_2", "style_3", "style_4", "style_5")
CONTENT_LAYER = "content"
STYLE_WEIGHT = 0.3
CONTENT_WEIGHT = 1.0


def _read_embeddings(
    spark: SparkSession, data_dir: str, layer: str, id_column: str
) -> DataFrame:
    outputs = read_table(spark, data_dir, "encoder_outputs").filter(
        col("layer") == layer
    )
    embeddings = outputs.select(
        col("subject_id").alias(id_column),
        "prompt",
        col("activations").alias("embedding"),
    )
    return filter_valid_embeddings(embeddings, EMBEDDING_DIM).dropDuplicates(
        [id_column]
    )


def read_image_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one valid ``embedding`` per ``image_id``."""
    return _read_embeddings(spark, data_dir, "embedding", "image_id").drop("prompt")


def read_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text and valid ``embedding`` of each ``prompt_id``, materialised to avoid rescanning the outputs."""
    return materialise(
        _read_embeddings(spark, data_dir, "prompt_embedding", "prompt_id")
    )


def find_best_images(embeddings: DataFrame, prompts: DataFrame) -> DataFrame:
    """Return the image with the highest match probability for each prompt."""
    best_matches = select_best_match_per_prompt(
        match_prompts(embeddings, prompts, EMBEDDING_DIM)
    )
    return best_matches.join(prompts, "prompt_id").select(
        "prompt_id", "prompt", "image_id", "prob"
    )


def embed_images(
    images: DataFrame,
    model_path: str,
    output_dir: str,
    model_loader: Callable[[bytes], ImageModel] = open_onnx,
    batch_size: int = 64,
) -> DataFrame:
    """Run a saved model on every image and write the ``embeddings``. ``model_loader`` deserialises the model."""
    return store_table(
        compute_image_embeddings(images, model_path, model_loader, batch_size),
        f"{output_dir}/embeddings",
    )


def text_image_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each image's match probability for every text prompt."""
    prompts = read_prompts(spark, data_dir)
    matches = match_prompts(
        read_image_embeddings(spark, data_dir), prompts, EMBEDDING_DIM
    )
    prompt_texts = broadcast_if_small(
        prompts.select("prompt_id", "prompt"), MAX_BROADCAST_PROMPTS
    )
    return matches.join(prompt_texts, "prompt_id").select(
        "image_id", "prompt_id", "prompt", "cosine", "prob"
    )


def best_image_per_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best-matching image for each text prompt."""
    return find_best_images(
        read_image_embeddings(spark, data_dir), read_prompts(spark, data_dir)
    )


def gram_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix (channel co-activations) of every style layer for each image."""
    return feature_maps.compute_gram_matrices(
        read_table(spark, data_dir, "encoder_outputs"), STYLE_LAYERS
    )


def style_content_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each render's style loss against its style image and content loss against its source photo."""
    renders = read_table(spark, data_dir, "images").filter(col("folder") == "render")
    return feature_maps.compute_style_content_scores(
        renders.select("image_id", "style_id", "content_id"),
        read_table(spark, data_dir, "encoder_outputs"),
        STYLE_LAYERS,
        CONTENT_LAYER,
        STYLE_WEIGHT,
        CONTENT_WEIGHT,
    )


def generated_image_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the float outputs of the first feature layer to RGB images and save them."""
    images = feature_maps.decode_generator_outputs(
        read_table(spark, data_dir, "encoder_outputs"), STYLE_LAYERS[0]
    )
    return store_table(
        images, f"{new_output_folder(spark, 'generated_image_export')}/images"
    )


def adversarial_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label-smoothed critic and generator losses, with photos as real and renders as fake."""
    outputs = read_table(spark, data_dir, "encoder_outputs")
    critic_outputs = outputs.filter(
        (col("layer") == "critic") & (size("activations") == 1)
    )
    logits = critic_outputs.select(
        col("subject_id").alias("image_id"),
        get("activations", 0).cast("double").alias("logit"),
    )
    samples = read_table(spark, data_dir, "images").filter(
        col("folder").isin("photo", "render")
    )
    labels = samples.select("image_id", (col("folder") == "photo").alias("is_real"))
    return metrics.compute_adversarial_losses(
        logits.filter(is_finite("logit"))
        .dropDuplicates(["image_id"])
        .join(labels, "image_id")
    )

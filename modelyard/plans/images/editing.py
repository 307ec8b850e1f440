"""Image ingestion, transformation and preprocessing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.operators.images import edits
from modelyard.operators.images.augment import augment
from modelyard.operators.images.pictures import (
    IMAGE_COLUMNS,
    transform_images,
    unpack_valid_images,
)
from modelyard.operators.ordering import with_position
from modelyard.operators.skew import (
    broadcast_if_small,
    salted_join,
    ensure_min_partitions,
)
from modelyard.operators.splits import random_order, with_batch_no
from modelyard.sources.folders import materialise, new_output_folder, store_table
from modelyard.sources.image_files import read_image_tree
from modelyard.sources.tables import read_table

MAX_SIDE = 600


def read_images(spark: SparkSession, data_dir: str, *folders: str) -> DataFrame:
    """Read the valid images in ``folders`` (all folders by default), with the image struct unpacked."""
    images = read_table(spark, data_dir, "images")
    return unpack_valid_images(
        images.filter(col("folder").isin(*folders)) if folders else images
    )


def read_image_pixels(spark: SparkSession, data_dir: str, *folders: str) -> DataFrame:
    """Return the ID and image columns of ``read_images``, partitioned for parallel pixel processing."""
    return ensure_min_partitions(
        read_images(spark, data_dir, *folders).select("image_id", *IMAGE_COLUMNS)
    )


def ingest_image_folder(
    spark: SparkSession, root_dir: str, output_dir: str
) -> DataFrame:
    """Decode a directory tree of image files once, and write the RGB ``images`` and the ``undecodable`` paths."""
    # Rebalance, since small input files produce tiny partitions and therefore tiny output files.
    files = materialise(read_image_tree(spark, root_dir).hint("rebalance"))
    files.filter(col("image.height") < 1).drop("image").write.parquet(
        f"{output_dir}/undecodable"
    )
    rgb_images = transform_images(
        unpack_valid_images(files).drop("path"), lambda image: image[:, :, ::-1]
    )
    return store_table(rgb_images.drop("channels"), f"{output_dir}/images")


def prepare_training_set(
    photos: DataFrame,
    output_dir: str,
    side: int = 64,
    batch_size: int = 128,
    normalise: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Write square training ``examples`` with the ``class_index`` of their subfolder and a random ``batch_no``."""
    order = random_order(["image_id"], seed)
    batched = with_batch_no(photos.select("image_id", "subfolder"), order, batch_size)
    subfolders = with_position(
        batched.select("subfolder").dropna().distinct(), ["subfolder"]
    )
    classes = subfolders.select(
        "subfolder", col("position").cast("int").alias("class_index")
    )
    labels = salted_join(batched, classes, ["subfolder"], ["image_id"], "left")
    resized = edits.to_square_pixel_values(
        ensure_min_partitions(photos.select("image_id", *IMAGE_COLUMNS)),
        side,
        normalise,
    )
    labelled = resized.join(
        broadcast_if_small(materialise(labels.drop("subfolder"))), "image_id"
    )
    examples = labelled.select("image_id", "class_index", "batch_no", "pixel_values")
    return store_table(examples, f"{output_dir}/examples")


def image_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the photos as batches of labelled, normalised 64x64 arrays for training an image generator."""
    output_dir = new_output_folder(spark, "image_training_set")
    return prepare_training_set(read_images(spark, data_dir, "photo"), output_dir)


def image_resize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize every image to half its height and width."""
    return edits.resize(read_image_pixels(spark, data_dir), 0.5).drop("channels")


def image_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downscale images so that the longer side is at most 600 pixels. Smaller images are not upscaled."""
    return edits.resize_to_max_side(read_image_pixels(spark, data_dir), MAX_SIDE).drop(
        "channels"
    )


def image_rotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate every image 45 degrees anticlockwise, expanding the canvas and padding with black."""
    return edits.rotate(read_image_pixels(spark, data_dir), 45).drop("channels")


def image_crop_flip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop every image to a fixed region, flip it vertically and save the result."""
    images = read_image_pixels(spark, data_dir)
    cropped = edits.crop(
        images, rows=range(50, 380), columns=range(20, 380), flipped=True
    )
    return store_table(
        cropped.drop("channels"),
        f"{new_output_folder(spark, 'image_crop_flip')}/images",
    )


def image_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 2,000 randomly downscaled, rotated and flipped variants of every character."""
    return augment(
        read_image_pixels(spark, data_dir, "character"),
        "image_id",
        variants=2000,
        max_scale=0.3,
    )


def pixel_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the style transfer images to a pretrained network's value range and channel order."""
    return edits.network_input(
        read_image_pixels(spark, data_dir, "photo", "style", "render")
    )

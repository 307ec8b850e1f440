"""Resize, rotate, crop, flip and normalise the images in a DataFrame. None of these triggers a shuffle."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, radians

from modelyard.functions import pixels
from modelyard.functions.numeric import as_column, integer_divide
from modelyard.operators.images.pictures import extract_image_features, transform_images

# Prevents floating-point error from flooring an exact integer size to the integer below.
SIZE_TOLERANCE = 1e-9

# ImageNet channel means in BGR order. Networks pretrained on ImageNet expect these to be subtracted.
IMAGENET_BGR_MEANS = (103.939, 116.779, 123.68)


def scaled_side(side: Column | str, scale: Column | float) -> Column:
    """Multiply a side length by ``scale`` and round down."""
    return floor(as_column(side) * scale + SIZE_TOLERANCE).cast("int")


def rotated_size(
    height: Column, width: Column, degrees: Column
) -> tuple[Column, Column]:
    """Return the height and width of a rotated image's bounding box, rounded down."""
    cos = F.abs(F.cos(radians(degrees)))
    sin = F.abs(F.sin(radians(degrees)))
    return scaled_side(cos * height + sin * width, 1), scaled_side(
        cos * width + sin * height, 1
    )


def resize(images: DataFrame, scale: float) -> DataFrame:
    """Scale both sides by the same factor, dropping images whose height or width would become zero."""
    height = scaled_side("height", scale)
    width = scaled_side("width", scale)
    return transform_images(
        images.filter(least(height, width) > 0), pixels.resize, height, width
    )


def resize_to_max_side(images: DataFrame, max_side: int) -> DataFrame:
    """Downscale images whose longer side exceeds ``max_side`` and flag them as ``shrunk``."""
    longer_side = greatest("height", "width", lit(max_side))
    target_size = [
        greatest(integer_divide(col(side).cast("long") * max_side, longer_side), lit(1))
        for side in ("height", "width")
    ]
    return transform_images(
        images.withColumn("shrunk", longer_side > max_side), pixels.resize, *target_size
    )


def rotate(images: DataFrame, degrees: Column | float, scale: float = 1.0) -> DataFrame:
    """Optionally scale, then rotate anticlockwise about the centre onto a black canvas expanded to fit."""
    angle = lit(degrees)
    size = rotated_size(col("height"), col("width"), angle)
    return transform_images(
        images if scale == 1 else resize(images, scale),
        pixels.rotate_once,
        angle,
        *size
    )


def crop(
    images: DataFrame, rows: range, columns: range, flipped: bool = False
) -> DataFrame:
    """Crop to a window clipped to the image bounds, optionally flipping vertically. Empty crops are dropped."""
    if not (rows and columns) or min(rows.start, columns.start) < 0:
        raise ValueError(
            "a crop window needs at least one row and one column, counted from 0"
        )
    overlapping = images.filter(
        (col("height") > rows.start) & (col("width") > columns.start)
    )
    window = np.s_[rows.start : rows.stop, columns.start : columns.stop]
    return transform_images(
        overlapping, lambda image: image[window][:: -1 if flipped else 1]
    )


def flip(images: DataFrame) -> DataFrame:
    """Flip every image vertically."""
    return transform_images(images, np.flipud)


def to_square_pixel_values(
    images: DataFrame, side: int, normalise: bool = True
) -> DataFrame:
    """Resize to a square and replace the pixels with unrounded ``pixel_values``, in [0, 1] if normalised."""
    divisor = 255 if normalise else 1
    return extract_image_features(
        images, lambda image: pixels.resize(image, side, side) / divisor, "pixel_values"
    )


def network_input(
    images: DataFrame, bgr_means: Sequence[float] = IMAGENET_BGR_MEANS
) -> DataFrame:
    """Replace the pixels with ``network_input``: BGR values with the channel means subtracted."""
    return extract_image_features(
        images, lambda image: image[:, :, ::-1] - np.array(bgr_means), "network_input"
    )

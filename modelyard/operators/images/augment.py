"""Random image augmentation: scaling, then rotation, then an optional flip."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from modelyard.functions import pixels
from modelyard.functions.draws import random_int
from modelyard.operators.images.edits import SIZE_TOLERANCE, rotated_size, scaled_side
from modelyard.operators.images.pictures import IMAGE_COLUMNS, iter_batch_images
from modelyard.operators.skew import get_core_count

PIXELS_PER_CHUNK = 100_000
VARIANT_SCHEMA = "variant_no int, scale double, angle int, flipped boolean, height int, width int, pixels binary"


def augmentation_params(scale: Column, angle: Column, flipped: Column) -> Column:
    """Build a struct of augmentation parameters, including the image size after scaling and after rotation."""
    scaled_size = [
        greatest(scaled_side(side, scale), lit(1)) for side in ("height", "width")
    ]
    values = [scale, angle, flipped, *scaled_size, *rotated_size(*scaled_size, angle)]
    names = [
        "scale",
        "angle",
        "flipped",
        "scaled_height",
        "scaled_width",
        "height",
        "width",
    ]
    return struct(*[value.alias(name) for value, name in zip(values, names)])


def random_augmentation_params(
    max_scale: float, seed: int, *key: Column | str
) -> Column:
    """Sample ``augmentation_params``: a scale in steps of 0.1 up to ``max_scale``, an integer angle and a flip flag."""
    params = _sample_params(max_scale, seed, *key)
    return augmentation_params(params.scale, params.angle, params.flipped)


def _sample_params(max_scale: float, seed: int, *key: Column | str) -> Column:
    scale_tenths = (
        random_int(math.ceil(max_scale * 10 - SIZE_TOLERANCE), seed, "scale", *key) + 1
    )
    return struct(
        (scale_tenths / 10).alias("scale"),
        random_int(360, seed, "angle", *key).cast("int").alias("angle"),
        (random_int(2, seed, "flip", *key) == 1).alias("flipped"),
    )


def apply_augmentation(image: np.ndarray, params: dict) -> np.ndarray:
    """Apply one set of ``augmentation_params`` to an image. Runs on executors."""
    scaled = pixels.to_uint8(
        pixels.resize(image, params["scaled_height"], params["scaled_width"])
    )
    if not (params["angle"] or params["flipped"]):
        return scaled
    return pixels.rotate_once(
        scaled, params["angle"], params["height"], params["width"], params["flipped"]
    )


def augment(
    images: DataFrame, key: str, variants: int, max_scale: float, seed: int = 0
) -> DataFrame:
    """Generate ``variants`` rows per image, each with its ``variant_no``, sampled parameters and RGB pixels.

    Each image is shuffled once per chunk of variants rather than once per variant, and a single task renders
    the whole chunk. Chunks are sized by pixel count and repartitioned across all tasks.
    """
    if variants < 1:
        raise ValueError("ask for at least one variant")
    area = col("height").cast("double") * col("width") * max_scale**2
    chunk_size = least(ceil(PIXELS_PER_CHUNK / area), lit(variants)).cast("int")
    variant_numbers = sequence(
        col("first"), least(col("first") + chunk_size, lit(variants)) - 1
    )
    samples = transform(
        variant_numbers,
        lambda n: _sample_params(max_scale, seed, key, n).withField("variant_no", n),
    )
    variant_params = transform(
        samples,
        lambda x: augmentation_params(x.scale, x.angle, x.flipped).withField(
            "variant_no", x.variant_no
        ),
    )
    chunks = images.withColumn(
        "first", explode(sequence(lit(0), lit(variants - 1), chunk_size))
    )
    chunks = chunks.repartition(
        max(get_core_count(images), images.rdd.getNumPartitions()), key, "first"
    )
    schema = StructType(
        [images.schema.toNullable()[key], *StructType.fromDDL(VARIANT_SCHEMA)]
    )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for image, key_value, chunk in zip(
                iter_batch_images(batch), batch[key], batch["draws"]
            ):
                rendered = _render_chunk(
                    image, pa.RecordBatch.from_struct_array(chunk.values)
                )
                yield rendered.append_column(
                    key, pa.repeat(key_value, len(rendered))
                ).select(schema.names)

    return chunks.select(key, *IMAGE_COLUMNS, variant_params.alias("draws")).mapInArrow(
        render_batches, schema
    )


def _render_chunk(image: np.ndarray, params: pa.RecordBatch) -> pa.RecordBatch:
    params = params.sort_by("scale")
    arrays = {
        name: params[name].to_numpy(zero_copy_only=False)
        for name in params.column_names
    }
    parts = []
    for scale in np.unique(arrays["scale"]):
        group = {
            name: values[arrays["scale"] == scale] for name, values in arrays.items()
        }
        resized = pixels.to_uint8(
            pixels.resize(image, group["scaled_height"][0], group["scaled_width"][0])
        )
        parts.append(
            pixels.rotate(
                resized,
                group["angle"],
                group["height"],
                group["width"],
                group["flipped"],
            ).tobytes()
        )
    offsets = np.append(0, np.cumsum(arrays["height"] * arrays["width"] * 3)).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(parts))]
    return params.append_column(
        "pixels", pa.Array.from_buffers(pa.binary(), len(params), buffers)
    )

"""Image validation and per-image transformations."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, length
from pyspark.sql.types import StructType

from modelyard.functions.numeric import as_column
from modelyard.functions.pixels import to_uint8, to_rgb

IMAGE_COLUMNS = ["height", "width", "channels", "pixels"]
IMAGE_SCHEMA = "height int, width int, channels int, pixels binary"

# Output batches are flushed at roughly this size, even when results are much larger than their input.
MAX_CHUNK_BYTES = 16 << 20


def unpack_valid_images(images: DataFrame, struct_col: str = "image") -> DataFrame:
    """Flatten an image struct, keeping non-empty grey, RGB and RGBA images with the expected byte length."""
    unpacked = images.select("*", f"{struct_col}.*").drop(struct_col)
    size_matches = length("pixels") == col("height").cast("double") * col(
        "width"
    ) * col("channels")
    return unpacked.filter(
        (least("height", "width") > 0) & col("channels").isin(1, 3, 4) & size_matches
    )


def transform_images(
    images: DataFrame,
    func: Callable[..., np.ndarray],
    *arg_cols: Column | str,
    consumed: Sequence[str] = (),
) -> DataFrame:
    """Replace each image with ``func(rgb_image, *arg_cols)``, rounded to uint8.

    Columns listed in ``consumed`` are dropped; all others are passed through.
    """
    return _map_images(
        images,
        func,
        arg_cols,
        images.drop(*IMAGE_COLUMNS, *consumed).columns,
        IMAGE_SCHEMA,
        picture_columns,
    )


def extract_image_features(
    images: DataFrame,
    extractor: Callable[..., np.ndarray],
    output_col: str,
    *arg_cols: Column | str,
) -> DataFrame:
    """Replace the pixel data with a float array ``output_col`` from ``extractor(rgb_image, *arg_cols)``."""

    def to_arrow(results: list[np.ndarray]) -> list[pa.Array]:
        return [
            pa.array(
                [result.astype(np.float32).ravel() for result in results],
                pa.list_(pa.float32()),
            )
        ]

    passthrough_cols = images.drop("channels", "pixels").columns
    return _map_images(
        images,
        extractor,
        arg_cols,
        passthrough_cols,
        f"{output_col} array<float>",
        to_arrow,
    )


def iter_batch_images(batch: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    """Iterate lazily over the images in an Arrow batch as RGB arrays."""
    shapes = zip(*(batch[name].to_pylist() for name in IMAGE_COLUMNS[:-1]))
    return (
        to_rgb(*shape, pixels.as_buffer())
        for shape, pixels in zip(shapes, batch["pixels"])
    )


def picture_columns(pictures: Sequence[np.ndarray]) -> list[pa.Array]:
    """Convert images to Arrow arrays matching ``IMAGE_COLUMNS``, rounding pixels to uint8."""
    shapes = np.array([image.shape for image in pictures], np.int32).T
    return [
        *map(pa.array, shapes),
        pa.array([to_uint8(image).tobytes() for image in pictures], pa.binary()),
    ]


def _map_images(
    images: DataFrame,
    func: Callable[..., np.ndarray],
    arg_cols: tuple[Column | str, ...],
    passthrough_cols: list[str],
    result_ddl: str,
    to_arrow: Callable[[list[np.ndarray]], list[pa.Array]],
) -> DataFrame:
    arg_names = [f"_argument_{index}" for index in range(len(arg_cols))]
    schema = StructType(
        [
            *images.select(*passthrough_cols).schema.toNullable(),
            *StructType.fromDDL(result_ddl),
        ]
    )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, buffered_bytes = [], 0
            for end, inputs in enumerate(
                zip(iter_batch_images(batch), *(batch[name] for name in arg_names)),
                start=1,
            ):
                results.append(
                    func(inputs[0], *(value.as_py() for value in inputs[1:]))
                )
                buffered_bytes += results[-1].nbytes
                if buffered_bytes >= MAX_CHUNK_BYTES or end == len(batch):
                    passthrough = batch.select(passthrough_cols).slice(
                        end - len(results), len(results)
                    )
                    yield pa.record_batch(
                        [*passthrough.columns, *to_arrow(results)], schema.names
                    )
                    results, buffered_bytes = [], 0

    return images.withColumns(
        dict(zip(arg_names, map(as_column, arg_cols)))
    ).mapInArrow(map_partition, schema)

"""Batch inference with a saved model over a DataFrame of images."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size
from pyspark.sql.types import ArrayType, DoubleType

from modelyard.functions import pixels
from modelyard.functions.batches import flatten_values, from_matrix
from modelyard.operators.images.pictures import IMAGE_COLUMNS, iter_batch_images
from modelyard.sources.folders import read_bytes
from modelyard.sources.weights import (
    MAX_MODEL_BYTES,
    WEIGHTS_FILE,
    unpack_arrays,
    write_arrays,
)

# Maps a batch of RGB images, which may differ in size, to a matrix with one row per image.
ImageModel = Callable[[Sequence[np.ndarray]], np.ndarray]


def open_onnx(content: bytes) -> ImageModel:
    """Load an ONNX model that takes float32 RGB input in [0, 1] with NHWC layout.

    Images of the same shape are batched together. ONNX Runtime is only required where this is called.
    """
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        content, options, providers=["CPUExecutionProvider"]
    )
    input_name = session.get_inputs()[0].name

    def predict(images: Sequence[np.ndarray]) -> np.ndarray:
        outputs = {}
        for shape in {image.shape for image in images}:
            indices = [
                index for index, image in enumerate(images) if image.shape == shape
            ]
            batch = (
                np.stack([images[index] for index in indices]).astype(np.float32) / 255
            )
            outputs.update(zip(indices, session.run(None, {input_name: batch})[0]))
        return np.stack([outputs[index] for index in range(len(images))])

    return predict


def export_dense_model(hidden_units: DataFrame, folder: str) -> str:
    """Write a network's hidden units to a weights file for ``open_units`` and return its path.

    Each unit has a ``bias``, input ``weights`` for a square RGB image in [0, 1], and output weights in
    ``direction``.
    """
    param_count = hidden_units.agg(
        F.sum(size("weights") + size("direction") + 1)
    ).first()[0]
    if not param_count or 4 * param_count > MAX_MODEL_BYTES:
        raise ValueError(
            f"an encoder needs at least one unit and at most {MAX_MODEL_BYTES} bytes"
        )
    table = hidden_units.toArrow().sort_by("unit_id")
    arrays = {
        name: flatten_values(table[name]).reshape(len(table), -1)
        for name in ("weights", "direction")
    }
    write_arrays(
        hidden_units.sparkSession, folder, {**arrays, "bias": table["bias"].to_numpy()}
    )
    return f"{folder}/{WEIGHTS_FILE}"


def open_units(content: bytes) -> ImageModel:
    """Load a dense network with one ReLU hidden layer. Images are resized to its square input size."""
    params = unpack_arrays(content)
    side = math.isqrt(params["weights"].shape[1] // 3)

    def predict(images: Sequence[np.ndarray]) -> np.ndarray:
        inputs = (
            np.stack([pixels.resize(image, side, side).ravel() for image in images])
            / 255
        )
        return (
            np.maximum(inputs @ params["weights"].T + params["bias"], 0)
            @ params["direction"]
        )

    return predict


def compute_image_embeddings(
    images: DataFrame,
    model_path: str,
    model_loader: Callable[[bytes], ImageModel] = open_onnx,
    batch_size: int = 64,
) -> DataFrame:
    """Replace the image columns with an ``embedding`` computed by a saved model.

    The model file is size-checked and broadcast. ``model_loader`` deserialises it once per task, and the
    model is called with up to ``batch_size`` images at a time.
    """
    spark = images.sparkSession
    passthrough_df = images.drop(*IMAGE_COLUMNS)
    model_broadcast = spark.sparkContext.broadcast(
        read_bytes(spark, model_path, MAX_MODEL_BYTES)
    )
    passthrough_cols = passthrough_df.columns

    def embed_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_loader(model_broadcast.value)
        for batch in filter(len, batches):
            outputs = [
                model(list(iter_batch_images(batch.slice(start, batch_size))))
                for start in range(0, len(batch), batch_size)
            ]
            embeddings = from_matrix(np.concatenate(outputs).astype(float))
            yield batch.select(passthrough_cols).append_column("embedding", embeddings)

    return images.mapInArrow(
        embed_partition,
        passthrough_df.schema.toNullable().add("embedding", ArrayType(DoubleType())),
    )

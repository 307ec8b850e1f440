"""Image input and output specs for saved models, and a patch convolution model."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, size

from modelyard.functions import pixels
from modelyard.functions.arrays import all_finite
from modelyard.operators.images.pictures import IMAGE_COLUMNS
from modelyard.operators.inference import InputSpec, OutputSpec, TensorModel, Tensors
from modelyard.operators.ordering import top_n_per_key
from modelyard.sources.weights import (
    MAX_MODEL_BYTES,
    WEIGHTS_FILE,
    unpack_arrays,
    write_arrays,
)

# A layer's feature map, from a tensor with HWC (height, width, channels) layout.
FEATURE_MAP_OUTPUT = OutputSpec(
    "height int, width int, channels int, activations array<double>",
    lambda tensor: (*tensor.shape, tensor.astype(float).ravel()),
)

# An HWC RGB tensor in [-1, 1], converted to uint8. The pixels are hex-encoded because
# ``predict_batch_udf`` cannot return binary values.
GENERATED_IMAGE_OUTPUT = OutputSpec(
    "height int, width int, pixels string",
    lambda tensor: (*tensor.shape[:2], pixels.signed_to_uint8(tensor).tobytes().hex()),
)


def image_input(max_side: int) -> InputSpec:
    """Build an input spec that converts a valid image to an HWC RGB tensor in [0, 1].

    Larger images are downscaled to ``max_side`` without rounding the pixel values.
    """

    def to_tensor(height: int, width: int, channels: int, content: bytes) -> np.ndarray:
        longest_side = int(max(height, width, max_side))
        target_size = (
            max(int(side) * max_side // longest_side, 1) for side in (height, width)
        )
        return (
            pixels.resize(pixels.to_rgb(height, width, channels, content), *target_size)
            / 255
        )

    return InputSpec(IMAGE_COLUMNS, [None] * len(IMAGE_COLUMNS), to_tensor)


def export_conv_model(filters: DataFrame, layers: Sequence[str], folder: str) -> str:
    """Write convolution filters to a weights file for ``open_filters`` and return its path.

    Each row holds the ``weights`` of ``channels`` RGB filters of size ``patch`` x ``patch``. For each
    ``layer``, the row with the lowest ``layer_id`` among those with complete, finite weights is used. A layer
    with no such row has zero channels and therefore produces no valid feature map.
    """
    size_matches = size("weights") == 3.0 * col("channels") * col("patch") * col(
        "patch"
    )
    is_valid = (least("channels", "patch") > 0) & size_matches & all_finite("weights")
    valid_filters = filters.filter(col("layer").isin(list(layers)) & is_valid)
    selected_filters = top_n_per_key(valid_filters, ["layer"], ["layer_id"], 1, "turn")
    if (
        4 * (selected_filters.agg(F.sum(size("weights"))).first()[0] or 0)
        > MAX_MODEL_BYTES
    ):
        raise ValueError(f"the filters take more than {MAX_MODEL_BYTES} bytes")
    arrays = dict.fromkeys(layers, np.zeros((0, 1, 1, 3), np.float32))
    for row in selected_filters.collect():
        arrays[row.layer] = np.array(row.weights, np.float32).reshape(
            row.channels, row.patch, row.patch, 3
        )
    write_arrays(filters.sparkSession, folder, arrays)
    return f"{folder}/{WEIGHTS_FILE}"


def open_filters(content: bytes) -> TensorModel:
    """Load a model whose layers each apply a non-overlapping convolution and ReLU to the ``picture`` input."""
    layers = {
        name: filters.astype(float) for name, filters in unpack_arrays(content).items()
    }

    def predict(inputs: Tensors) -> Tensors:
        return {
            name: _convolve_patches(inputs["picture"], filters)
            for name, filters in layers.items()
        }

    return predict


def _convolve_patches(images: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Convolve and apply ReLU, cropping partial patches and zero-padding sides shorter than one patch."""
    (batch_size, height, width, _), patch_size = images.shape, filters.shape[1]
    rows = max(height // patch_size, 1)
    columns = max(width // patch_size, 1)
    padded = np.zeros((batch_size, rows * patch_size, columns * patch_size, 3))
    padded[:, :height, :width] = images[:, : rows * patch_size, : columns * patch_size]
    patches = padded.reshape(batch_size, rows, patch_size, columns, patch_size, 3)
    return np.maximum(np.tensordot(patches, filters, ((2, 4, 5), (1, 2, 3))), 0)

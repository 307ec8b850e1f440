"""Per-pixel reference implementations of image operations, used to verify the library."""

import math

import numpy as np

from modelyard.operators.images.pictures import IMAGE_COLUMNS
from tests.helpers import read_table_records


def load_valid_images(data_dir: str, *folders: str) -> dict[int, np.ndarray]:
    """Load valid images from the given folders (all by default) as RGB arrays keyed by image ID."""
    images = {}
    for row in read_table_records(data_dir, "images"):
        height, width, channels, pixels = (
            (row["image"] or {}).get(name, 0) for name in IMAGE_COLUMNS
        )
        is_valid = (
            min(height, width) > 0
            and channels in (1, 3, 4)
            and len(pixels) == height * width * channels
        )
        if is_valid and (not folders or row["folder"] in folders):
            image = np.frombuffer(pixels, np.uint8).reshape(height, width, channels)
            images[row["image_id"]] = image[
                :, :, [0, 0, 0] if channels == 1 else [0, 1, 2]
            ].astype(float)
    return images


def row_to_image(row: dict) -> np.ndarray:
    """Convert a result row's pixels to an RGB array."""
    return (
        np.frombuffer(row["pixels"], np.uint8)
        .reshape(row["height"], row["width"], 3)
        .astype(float)
    )


def assert_image_close(row: dict, expected: np.ndarray, tolerance: float = 0.0) -> None:
    """Assert that a result row's image matches the expected array within the tolerance."""
    assert (row["height"], row["width"]) == expected.shape[:2]
    assert np.abs(row_to_image(row) - expected).max() <= tolerance


def sample(image: np.ndarray, y: float, x: float) -> np.ndarray:
    """Sample a point with bilinear interpolation, treating out-of-bounds pixels as black."""
    value = np.zeros(3)
    for row in (math.floor(y), math.floor(y) + 1):
        for column in (math.floor(x), math.floor(x) + 1):
            if 0 <= row < image.shape[0] and 0 <= column < image.shape[1]:
                value += image[row, column] * (1 - abs(y - row)) * (1 - abs(x - column))
    return value


def resize_image(image: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize an image using bilinear interpolation with half-pixel centres."""
    y_coords, x_coords = (
        [
            min(max((index + 0.5) * old_size / new_size - 0.5, 0), old_size - 1)
            for index in range(new_size)
        ]
        for old_size, new_size in zip(image.shape, (height, width))
    )
    return np.array([[sample(image, y, x) for x in x_coords] for y in y_coords])


def shrunk(image: np.ndarray, scale: float) -> np.ndarray:
    """Resize by `scale` (rounded to tenths), keeping at least one pixel per side, and round the pixel values."""
    return np.floor(
        resize_image(
            image, *(max(side * round(scale * 10) // 10, 1) for side in image.shape[:2])
        )
        + 0.5
    )


def rotate_image(image: np.ndarray, degrees: float) -> np.ndarray:
    """Rotate an image anticlockwise, sizing the canvas to fit the result."""
    (h, w, _), cos, sin = (
        image.shape,
        math.cos(math.radians(degrees)),
        math.sin(math.radians(degrees)),
    )
    height = int(abs(cos) * h + abs(sin) * w)
    width = int(abs(cos) * w + abs(sin) * h)
    y_offsets = np.arange(height) - height / 2
    x_offsets = np.arange(width) - width / 2
    return np.array(
        [
            [
                sample(image, h / 2 + sin * x + cos * y, w / 2 + cos * x - sin * y)
                for x in x_offsets
            ]
            for y in y_offsets
        ]
    )


def overlay_image(
    background: np.ndarray, overlay: np.ndarray, top: int, left: int
) -> np.ndarray:
    """Paste the overlay pixels that meet the luma threshold onto a copy of the background."""
    canvas = background.copy()
    for y, x in np.ndindex(overlay.shape[:2]):
        if overlay[y, x] @ (299, 587, 114) >= 10500:
            canvas[top + y, left + x] = overlay[y, x]
    return canvas

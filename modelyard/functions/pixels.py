"""Pixel operations on a single image, stored as an array of shape (height, width, RGB channels)."""

import numpy as np

# RGB weights for computing luma, and the minimum luma at which a pixel counts as opaque.
LUMA_WEIGHTS = (299, 587, 114)
OPACITY_THRESHOLD = 10_500


def to_rgb(height: int, width: int, channels: int, pixels: bytes) -> np.ndarray:
    """Convert greyscale, RGB or RGBA bytes to an RGB image, replicating grey and dropping alpha."""
    picture = np.frombuffer(pixels, np.uint8).reshape(height, width, channels)
    return picture.repeat(3, axis=2) if channels == 1 else picture[:, :, :3]


def to_uint8(picture: np.ndarray) -> np.ndarray:
    """Round an image to ``uint8`` values."""
    return picture if picture.dtype == np.uint8 else (picture + 0.5).astype(np.uint8)


def signed_to_uint8(values: np.ndarray) -> np.ndarray:
    """Rescale generator output from [-1, 1] to ``uint8``, clipping and rounding down."""
    return (np.clip((values.astype(float) + 1) / 2, 0, 1) * 255).astype(np.uint8)


def resize(picture: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize bilinearly with half-pixel centres and edge replication, without antialiasing or rounding."""
    for axis, size in enumerate((height, width)):
        old_size = picture.shape[axis]
        if size != old_size:
            coords = np.clip(
                (np.arange(size) + 0.5) * old_size / size - 0.5, 0, old_size - 1
            )
            lower = coords.astype(np.int64)
            weight = (coords - lower).reshape((-1,) + (1,) * (2 - axis))
            picture = (
                picture.take(lower, axis) * (1 - weight)
                + picture.take(lower + 1, axis, mode="clip") * weight
            )
    return picture


def rotate(
    picture: np.ndarray,
    degrees: np.ndarray,
    heights: np.ndarray,
    widths: np.ndarray,
    flipped: np.ndarray,
) -> np.ndarray:
    """Rotate an image anticlockwise about its centre onto several black canvases at once.

    A ``flipped`` canvas is also flipped vertically. Returns the concatenated RGB pixels of all canvases.
    """
    height, width, _ = picture.shape
    canvas_idx = np.repeat(np.arange(len(degrees)), heights)
    out_row = np.arange(len(canvas_idx)) - (np.cumsum(heights) - heights)[canvas_idx]
    dy = (
        np.where(flipped[canvas_idx], heights[canvas_idx] - 1 - out_row, out_row)
        - heights[canvas_idx] / 2
    )
    cos = np.cos(np.radians(degrees))[canvas_idx]
    sin = np.sin(np.radians(degrees))[canvas_idx]
    row_widths = widths[canvas_idx]
    dx = np.arange(row_widths.sum()) - np.repeat(
        np.cumsum(row_widths) - row_widths / 2, row_widths
    )

    # Zero-pad the image so that out-of-bounds coordinates sample black.
    padded = (
        np.pad(picture, ((1, 2), (1, 2), (0, 0)))
        .reshape(-1, 3)
        .T.astype(np.float32, order="C")
    )
    x = np.clip(
        np.repeat(width / 2 + 1 - sin * dy, row_widths)
        + np.repeat(cos, row_widths) * dx,
        0,
        width + 1,
    )
    y = np.clip(
        np.repeat(height / 2 + 1 + cos * dy, row_widths)
        + np.repeat(sin, row_widths) * dx,
        0,
        height + 1,
    )
    column = x.astype(np.int64)
    row = y.astype(np.int64)
    x_weight = (x - column).astype(np.float32)
    y_weight = (y - row).astype(np.float32)
    upper, lower = (
        padded.take(corner, 1) * (1 - x_weight) + padded.take(corner + 1, 1) * x_weight
        for corner in (row * (width + 3) + column, (row + 1) * (width + 3) + column)
    )
    return to_uint8(upper + (lower - upper) * y_weight).T


def rotate_once(
    picture: np.ndarray, degrees: float, height: int, width: int, flipped: bool = False
) -> np.ndarray:
    """Apply ``rotate`` with a single canvas."""
    canvas_args = (np.array([value]) for value in (degrees, height, width, flipped))
    return rotate(picture, *canvas_args).reshape(height, width, 3)


def paste_overlay(
    canvas: np.ndarray, overlay: np.ndarray, top: int, left: int
) -> np.ndarray:
    """Paste an overlay onto the canvas in place, treating near-black pixels as transparent."""
    region = canvas[top : top + overlay.shape[0], left : left + overlay.shape[1]]
    np.copyto(
        region,
        overlay,
        where=(overlay @ np.array(LUMA_WEIGHTS) >= OPACITY_THRESHOLD)[:, :, None],
    )
    return canvas

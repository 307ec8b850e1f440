"""Composite character images onto backgrounds. Both inputs are image DataFrames with an ``image_id``.

Collages are planned using IDs only. Pixel data is joined last, and only for the selected images.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    repeat,
    sequence,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from modelyard.functions import pixels
from modelyard.functions.draws import sample_distinct_ints, random_int
from modelyard.functions.numeric import integer_divide
from modelyard.operators.images.augment import (
    apply_augmentation,
    random_augmentation_params,
    augmentation_params,
)
from modelyard.operators.images.pictures import IMAGE_COLUMNS, transform_images
from modelyard.operators.ordering import with_position
from modelyard.operators.skew import BROADCAST_ROWS, get_core_count
from modelyard.session import map_concurrently

CORNERS = ("top_left", "top_right", "bottom_left", "bottom_right")

# Height and width of the white fallback canvas used when there is no background.
BLANK_SIZE = (600, 800)
WHITE = 255

MAX_LAYERS = 1000
MAX_SHARED_BYTES = 1 << 28
COLLAGES_PER_TASK = 1000


@dataclass(frozen=True)
class CollageSettings:
    """Configuration for collage generation.

    Each collage gets a random background and distinct random characters, whose count is sampled from
    ``layer_counts``. If ``layer_counts`` is None, each gets the first background and all characters.
    Characters are scaled by ``scale``. If ``vary`` is set, they are instead randomly scaled (up to
    ``scale``), rotated and flipped.
    """

    count: int = 2000
    layer_counts: Sequence[int] | None = (1,)
    scale: float = 1.0
    vary: bool = False
    seed: int = 0
    blank_size: tuple[int, int] = BLANK_SIZE


@dataclass(frozen=True)
class _IndexedImages:
    """Images with a zero-based index for random sampling."""

    pictures: DataFrame
    positions: DataFrame
    size: int

    @classmethod
    def of(cls, images: DataFrame) -> Self:
        """Index the images in ``image_id`` order."""
        positions = with_position(images.select("image_id"), ["image_id"]).drop(
            "group_size"
        )
        return cls(
            images.select("image_id", *IMAGE_COLUMNS), positions, positions.count()
        )

    def fetch(self, selections: DataFrame, max_rows: int) -> DataFrame:
        """Join each selection to the image at its ``position``, broadcasting small selections to avoid a shuffle."""
        hint = broadcast if max_rows <= BROADCAST_ROWS else lambda df: df
        return self.pictures.join(
            hint(self.positions.join(hint(selections), "position")), "image_id"
        )


def make_collages(
    backgrounds: DataFrame, characters: DataFrame, settings: CollageSettings
) -> DataFrame:
    """Generate one image per ``collage_no``, with its ``background_id`` and its ``layers`` in paste order.

    Each layer has a ``character_id`` and a random top-left position (``top_row``, ``left_column``). If the
    character does not fit, its position is null and it is skipped.
    """
    spark = backgrounds.sparkSession
    seed = settings.seed
    background_index, character_index = map_concurrently(
        spark, _IndexedImages.of, [backgrounds, characters]
    )
    max_layer_count = min(
        max(settings.layer_counts or [character_index.size]), character_index.size
    )
    if max_layer_count > MAX_LAYERS:
        raise ValueError(
            f"a collage takes at most {MAX_LAYERS} characters, not {max_layer_count}"
        )
    plan = _sample_images(
        spark.range(settings.count),
        background_index.size,
        character_index.size,
        settings,
    )
    if background_index.size:
        canvases = background_index.fetch(
            plan.select("collage_no", col("background").alias("position")),
            settings.count,
        )
    else:
        canvases = plan.withColumns(
            {
                "image_id": lit(None).cast("long"),
                **_blank_image_columns(settings.blank_size),
            }
        )

    if settings.vary:
        params = random_augmentation_params(
            settings.scale, seed, "collage_no", "layer_no"
        )
    else:
        params = augmentation_params(lit(float(settings.scale)), lit(0), lit(False))
    layer = struct(
        "layer_no",
        col("image_id").alias("character_id"),
        params.alias("change"),
        *IMAGE_COLUMNS,
    )
    selections = plan.select(
        "collage_no", posexplode("characters").alias("layer_no", "position")
    )
    num_partitions = max(get_core_count(plan), settings.count // COLLAGES_PER_TASK)
    layer_stacks = (
        character_index.fetch(selections, settings.count * max_layer_count)
        .repartition(num_partitions, "collage_no")
        .groupBy("collage_no")
        .agg(sort_array(collect_list(layer)).alias("stack"))
    )
    layouts = (
        canvases.select(
            "collage_no", col("image_id").alias("background_id"), *IMAGE_COLUMNS
        )
        .repartition(num_partitions, "collage_no")
        .join(layer_stacks.hint("shuffle_hash"), "collage_no", "left")
        .withColumn(
            "stack",
            transform(
                coalesce("stack", array()), lambda x: _with_random_position(x, seed)
            ),
        )
        .withColumn(
            "layers",
            transform("stack", lambda x: x.dropFields("layer_no", *IMAGE_COLUMNS)),
        )
    )
    return transform_images(layouts, _paste_layers, "stack", consumed=["stack"])


def paste_in_corners(
    backgrounds: DataFrame, characters: DataFrame, corners: Sequence[str] = CORNERS
) -> DataFrame:
    """Paste each character that fits onto the first background, producing one image per ``corner``.

    Characters are aligned to the edges. ``centre_row`` and ``centre_column`` give the character's centre.
    """
    size_limited_pixels = when(length("pixels") <= MAX_SHARED_BYTES, col("pixels"))
    first_row = (
        backgrounds.withColumn("pixels", size_limited_pixels)
        .orderBy("image_id")
        .select(*IMAGE_COLUMNS)
        .first()
    )
    if first_row and first_row.pixels is None:
        raise ValueError(
            f"a background for every task may have at most {MAX_SHARED_BYTES} bytes"
        )
    background = (
        pixels.to_rgb(*first_row)
        if first_row
        else np.full((*BLANK_SIZE, 3), WHITE, np.uint8)
    )
    max_top = background.shape[0] - col("height")
    max_left = background.shape[1] - col("width")
    top = when(col("corner").startswith("top"), 0).otherwise(max_top)
    left = when(col("corner").endswith("left"), 0).otherwise(max_left)
    layouts = (
        characters.filter(least(max_top, max_left) >= 0)
        .withColumn("corner", explode(lit(list(corners))))
        .select(
            col("image_id").alias("character_id"),
            "corner",
            (top + integer_divide(col("height"), 2)).cast("int").alias("centre_row"),
            (left + integer_divide(col("width"), 2)).cast("int").alias("centre_column"),
            *IMAGE_COLUMNS,
        )
    )
    return transform_images(
        layouts,
        lambda character, *position: pixels.paste_overlay(
            background.copy(), character, *position
        ),
        top,
        left,
    )


def _blank_image_columns(size: tuple[int, int]) -> dict[str, Column]:
    white_pixels = unhex(repeat(lit(f"{WHITE:x}"), size[0] * size[1]))
    return dict(zip(IMAGE_COLUMNS, [lit(size[0]), lit(size[1]), lit(1), white_pixels]))


def _sample_images(
    collage_ids: DataFrame,
    num_backgrounds: int,
    num_characters: int,
    settings: CollageSettings,
) -> DataFrame:
    """Sample the ``background`` index and ``characters`` indices for each collage."""
    if settings.layer_counts is None:
        background_position = lit(0)
        character_positions = F.slice(
            sequence(lit(0), lit(num_characters)), 1, num_characters
        )
    else:
        background_position = random_int(
            max(num_backgrounds, 1), settings.seed, "background", "id"
        )
        layer_count_index = random_int(
            len(settings.layer_counts), settings.seed, "layers", "id"
        ).cast("int")
        character_positions = sample_distinct_ints(
            num_characters,
            get(lit(list(settings.layer_counts)), layer_count_index),
            settings.seed,
            "character",
            "id",
        )
    return collage_ids.select(
        col("id").cast("int").alias("collage_no"),
        background_position.alias("background"),
        character_positions.alias("characters"),
    )


def _with_random_position(layer: Column, seed: int) -> Column:
    """Add a random top-left position to a layer. The maximum offset is excluded unless the fit is exact."""
    max_offsets = {
        "top_row": col("height") - layer.change.height,
        "left_column": col("width") - layer.change.width,
    }
    fits = least(*max_offsets.values()) >= 0
    positioned_layer = layer
    for name, max_offset in max_offsets.items():
        offset = random_int(
            greatest(max_offset, lit(1)), seed, name, "collage_no", layer.layer_no
        )
        positioned_layer = positioned_layer.withField(
            name, when(fits, offset.cast("int"))
        )
    return positioned_layer


def _paste_layers(background: np.ndarray, stack: list[dict]) -> np.ndarray:
    canvas = background.copy()
    for layer in stack:
        if layer["top_row"] is not None:
            character = apply_augmentation(
                pixels.to_rgb(*(layer[name] for name in IMAGE_COLUMNS)), layer["change"]
            )
            pixels.paste_overlay(
                canvas, character, layer["top_row"], layer["left_column"]
            )
    return canvas

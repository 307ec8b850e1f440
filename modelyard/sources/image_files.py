"""Reader for a directory tree of image files, laid out as ``<folder>/[<subfolder>/]<image id>``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    element_at,
    lit,
    size,
    split,
    substring_index,
    when,
)

from modelyard.sources.manifest import FileManifest

DECODED_IMAGE_EXPR = "struct(image.height, image.width, image.nChannels AS channels, image.data AS pixels) AS image"
INVALID_IMAGE_EXPR = (
    "named_struct('height', -1, 'width', -1, 'channels', -1, 'pixels', X'') AS image"
)


def read_image_tree(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per file under ``root`` with its ``path``, the fields parsed from it, and the ``image``.

    Hidden files are included. Spark decodes PNG, JPEG, BMP and GIF in BGR or BGRA channel order. Empty or
    undecodable files have a height of -1. ``image_id`` is the file name without its extension, or null if
    that is not numeric.
    """
    manifest = FileManifest.of(spark, root)
    decoded_df = manifest.read("image", dropInvalid=False).selectExpr(
        "file", DECODED_IMAGE_EXPR
    )
    segments = split("file", "/")
    return decoded_df.union(
        manifest.empty_files().selectExpr("file", INVALID_IMAGE_EXPR)
    ).select(
        concat_ws("/", lit(root.rstrip("/")), "file").alias("path"),
        substring_index(element_at(segments, -1), ".", 1)
        .try_cast("long")
        .alias("image_id"),
        when(size(segments) > 1, segments[0]).alias("folder"),
        when(
            size(segments) > 2,
            array_join(F.slice(segments, 2, size(segments) - 2), "/"),
        ).alias("subfolder"),
        "image",
    )

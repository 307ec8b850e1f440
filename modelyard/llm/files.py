"""Raw file I/O inside tasks, for formats that have no Spark data source.

Reads go through Spark, so they support every file system that Spark does. Writes go through PyArrow, which
supports mounted folders, HDFS, S3, GCS and Azure, and uses its own credentials.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.sources.folders import ensure_folder
from modelyard.sources.manifest import FileManifest

BUFFER_BYTES = 1 << 20
LINE_BYTES = 256
CHUNK_DELIMITER = b"\r\n"
PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"


def read_chunks(manifest: FileManifest) -> DataFrame:
    """Read raw bytes as rows of ``file``, ``size`` and ``chunk``, each file in order and in one partition.

    The text source splits the bytes on ``CHUNK_DELIMITER`` without decoding them. Hadoop's pass-through codec
    stops it from decompressing a file or creating input splits. An empty file yields one empty chunk.
    """
    # Shaded Hadoop builds rename the codec's config key, so look it up at runtime.
    extension_key = getattr(
        manifest.files.sparkSession._jvm, PASSTHROUGH_CODEC
    ).OPT_EXTENSION
    codec_options = {
        "io.compression.codecs": PASSTHROUGH_CODEC,
        extension_key: manifest.ending,
    }
    lines_df = manifest.read("text", lineSep=CHUNK_DELIMITER.decode(), **codec_options)
    chunks_df = lines_df.select(
        "file", "size", col("value").cast("binary").alias("chunk")
    )
    return chunks_df.union(manifest.empty_files().selectExpr("file", "0", "X''"))


class ChunkedFile:
    """A file-like reader over one file's chunks. It can seek back as far as the last ``release`` offset."""

    def __init__(self, chunks: Iterator[bytes], size: int):
        self.size, self._chunks = size, chunks
        self._held = bytearray()
        self._start = 0
        self._position = 0

    def release(self, offset: int) -> None:
        """Discard the buffered bytes before ``offset``, which must already have been read."""
        del self._held[: offset - self._start]
        self._start = offset

    def seek(self, offset: int) -> int:
        self._position = offset
        return offset

    def tell(self) -> int:
        return self._position

    def read(self, count: int) -> bytes:
        end = min(self._position + count, self.size)
        if end <= self._position:
            return b""
        while (
            self._start + len(self._held) < end
            and (chunk := next(self._chunks, None)) is not None
        ):
            self._held += chunk + CHUNK_DELIMITER
        content = bytes(self._held[self._position - self._start : end - self._start])
        self._position += len(content)
        return content

    def readline(self, limit: int) -> bytes:
        line = b""
        while not line.endswith(b"\n") and (
            block := self.read(min(LINE_BYTES, limit - len(line)))
        ):
            head, line_feed, rest = block.partition(b"\n")
            line += head + line_feed
            self._position -= len(rest)
        return line


@dataclass(frozen=True)
class FileTree:
    """A serialisable handle to an output folder in which tasks create files."""

    file_system: FileSystem
    root: str

    @classmethod
    def make(cls, spark: SparkSession, folder: str) -> "FileTree":
        """Create the folder if it does not exist, resolving its path as Spark would."""
        file_system, root = FileSystem.from_uri(
            re.sub("^s3a:", "s3:", ensure_folder(spark, folder))
        )
        return cls(file_system, root.rstrip("/"))

    @contextmanager
    def create(self, name: str) -> Iterator[BinaryIO]:
        """Open a file for an atomic write, so that a failed task can safely be retried."""
        self.file_system.create_dir(posixpath.dirname(f"{self.root}/{name}"))
        temp_path = f"{self.root}/_partial-{uuid.uuid4().hex}"
        with self.file_system.open_output_stream(
            temp_path, None, BUFFER_BYTES
        ) as stream:
            yield stream
        self.file_system.move(temp_path, f"{self.root}/{name}")

"""Write pages to WARC files and read WARC files into a DataFrame of records.

Each task streams one file at a time, so memory use depends only on the longest record or corrupt segment.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from itertools import batched, chain, groupby
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.llm.files import ChunkedFile, FileTree, read_chunks
from modelyard.operators.unions import union_by_name
from modelyard.sources.folders import exists, materialise
from modelyard.sources.manifest import FileManifest

GZIP_START = b"\x1f\x8b\x08"
WARC_START = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 31
BLOCK_BYTES = 1 << 14
MAX_HEADER_BYTES = 1 << 20

RECORD_SCHEMA = (
    "replica string, file string, offset long, length long, digest binary, intact boolean, "
    "record_id string, url string"
)


def write_warc(
    pages: DataFrame, folder: str, date: str, compression: int = 6
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) to a new folder, one ``.warc.gz`` file per partition.

    Each row becomes a separately compressed resource record with the given ISO ``date``. Returns an index of
    ``page_id``, ``file``, ``offset`` and ``length``. Null HTML is written as empty and a null URL as
    ``about:blank``. Duplicate rows are kept and other columns are ignored. Empty input writes no files.
    """
    if exists(pages.sparkSession, folder):
        raise FileExistsError(folder)
    file_tree = FileTree.make(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        filename = f"pages-{TaskContext.get().partitionId():06}.warc.gz"
        with file_tree.create(filename) as stream:
            for batch in chain([first_batch], batches):
                offsets, lengths = [], []
                for page_id, url, html in zip(*batch.columns):
                    record = format_record(
                        page_id.as_py(), url.as_py(), html.as_py() or b"", date
                    )
                    offsets.append(stream.tell())
                    lengths.append(
                        stream.write(zlib.compress(record, compression, GZIP_WBITS))
                    )
                columns = [batch["page_id"], [filename] * len(batch), offsets, lengths]
                yield pa.record_batch(columns, ["page_id", "file", "offset", "length"])

    content = pages.select(
        col("page_id").cast("long"), "url", col("html").cast("binary")
    )
    return materialise(
        content.mapInArrow(
            write_partition, "page_id long, file string, offset long, length long"
        )
    )


def format_record(
    page_id: int | None, url: str | None, content: bytes, date: str
) -> bytes:
    """Serialise a page as a WARC 1.1 resource record."""
    target_uri = quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")
    digest = base64.b32encode(hashlib.sha1(content).digest()).decode()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target_uri} {digest} {date}').urn}>",
        "WARC-Date": date,
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(content),
        "WARC-Target-URI": target_uri,
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + BLANK_LINE + content + BLANK_LINE


def read_records(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Return one row per record in the ``.warc`` and ``.warc.gz`` files under each replica's folder.

    Every stored byte belongs to exactly one row, whose ``digest`` is the SHA-256 of its bytes. Data that
    cannot be parsed or fails its checksum becomes a row with ``intact`` false, extending to the next valid
    record. An empty file produces one such row. A missing folder raises an error.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for (replica, file, size), chunk_rows in groupby(rows, lambda row: row[:3]):
            source, file_info = ChunkedFile((row[3] for row in chunk_rows), size), {
                "replica": replica,
                "file": file,
            }
            for segments in batched(
                _scan_segments(source, file.endswith(".gz")), 10_000
            ):
                yield pa.RecordBatch.from_pylist(
                    [file_info | segment for segment in segments], arrow_schema
                )

    dfs = [
        read_chunks(FileManifest.of(spark, folder, suffix)).select(
            lit(replica).alias("replica"), "*"
        )
        for replica, folder in replicas.items()
        for suffix in (".warc", ".warc.gz")
    ]
    return (
        union_by_name(dfs).mapInArrow(scan_partition, RECORD_SCHEMA)
        if dfs
        else spark.createDataFrame([], RECORD_SCHEMA)
    )


class _Record(NamedTuple):
    end: int
    fields: dict[str, str]


def _scan_segments(source: ChunkedFile, compressed: bool) -> Iterator[dict]:
    parse, marker = (
        (_parse_gzip_record, GZIP_START)
        if compressed
        else (_parse_plain_record, WARC_START)
    )
    offset, size = 0, source.size
    while True:
        source.release(offset)
        record = parse(source, offset)
        resync_offsets = (
            pos
            for pos in _find_marker_offsets(source, marker, offset + 1)
            if parse(source, pos)
        )
        end, fields = record or (next(resync_offsets, size), {})
        yield {
            "offset": offset,
            "length": end - offset,
            "digest": _hash_range(source, offset, end, "sha256"),
            "intact": record is not None,
            "record_id": fields.get("warc-record-id"),
            "url": fields.get("warc-target-uri"),
        }
        if (offset := end) >= size:
            return


def _parse_gzip_record(source: ChunkedFile, offset: int) -> _Record | None:
    """Parse the gzip member at ``offset``, or return None if it is corrupt or not a WARC record."""
    source.seek(offset)
    decompressor = zlib.decompressobj(GZIP_WBITS)
    header = b""
    while not decompressor.eof:
        if not (block := source.read(BLOCK_BYTES)):
            return None
        try:
            decompressed = decompressor.decompress(block)
        except zlib.error:
            return None
        header += decompressed[: MAX_HEADER_BYTES - len(header)]
    end = source.tell() - len(decompressor.unused_data)
    return (
        _Record(end, _parse_header_fields(header.partition(BLANK_LINE)[0]))
        if header.startswith(WARC_START)
        else None
    )


def _parse_plain_record(source: ChunkedFile, offset: int) -> _Record | None:
    """Parse the uncompressed record at ``offset``, or return None if its length or block digest is invalid."""
    source.seek(offset)
    header = source.readline(BLOCK_BYTES)
    while header.startswith(WARC_START) and not header.endswith(BLANK_LINE):
        if not (line := source.readline(MAX_HEADER_BYTES - len(header))):
            return None
        header += line
    fields = _parse_header_fields(header)
    if not re.fullmatch("[0-9]{1,12}", fields.get("content-length", "")):
        return None
    start = offset + len(header)
    end = source.seek(start + int(fields["content-length"]))
    if source.read(len(BLANK_LINE)) != BLANK_LINE:
        return None
    algorithm, _, expected = fields.get("warc-block-digest", "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = _hash_range(source, start, end, algorithm)
        if expected.rstrip("=") not in (
            actual.hex(),
            base64.b32encode(actual).decode().lower().rstrip("="),
        ):
            return None
    return _Record(end + len(BLANK_LINE), fields)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _find_marker_offsets(
    source: ChunkedFile, marker: bytes, offset: int
) -> Iterator[int]:
    while True:
        source.seek(offset)
        if not (block := source.read(BLOCK_BYTES + len(marker) - 1)):
            return
        yield from (
            offset + match.start() for match in re.finditer(re.escape(marker), block)
        )
        offset += BLOCK_BYTES


def _hash_range(source: ChunkedFile, start: int, end: int, algorithm: str) -> bytes:
    source.seek(start)
    digest = hashlib.new(algorithm)
    for pos in range(start, end, BLOCK_BYTES):
        digest.update(source.read(min(BLOCK_BYTES, end - pos)))
    return digest.digest()

"""List all files under a directory and read them with Spark's built-in data sources, including hidden files.

Spark skips empty files and any path with a segment that starts with ``_`` or ``.``. The manifest lists
these too. Hidden files are read in place through a per-scan Hadoop ViewFs mount table that gives them
visible names. All access uses the session's file systems and credentials.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby
from operator import attrgetter
from typing import Self
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, regexp_replace, substring_index, unhex

from modelyard.functions.paths import decode_path
from modelyard.sources.folders import (
    exists,
    qualify_path,
    list_folder,
    path_depth,
    scratch_path,
)

FILES_PER_PAGE = 100_000
LINKS_PER_SCAN = 1_000

MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string(), "size": pa.int64(), "hidden_by": pa.string()}
)


@dataclass(frozen=True)
class FileManifest:
    """A recursive listing of the files under ``root`` whose names end with ``ending``.

    ``files`` has the columns ``file`` (relative path), ``size`` (bytes) and ``hidden_by`` (the path up to
    its last hidden segment, or null). ``hidden`` is the number of files with a hidden segment.
    """

    root: str
    ending: str
    files: DataFrame
    hidden: int

    @classmethod
    def of(cls, spark: SparkSession, root: str, ending: str = "") -> Self:
        """Build a manifest, writing the listing to a scratch table in pages. Fails if ``root`` is missing."""
        table_path = scratch_path(spark, "manifest")
        hidden_count = 0
        for entries in batched(_walk(spark, root, ending), FILES_PER_PAGE):
            page = pa.Table.from_pylist(entries, MANIFEST_SCHEMA)
            spark.createDataFrame(page).write.parquet(table_path, "append")
            hidden_count += len(page.drop_null())
        empty_df = spark.createDataFrame(MANIFEST_SCHEMA.empty_table())
        files_df = (
            spark.read.schema(empty_df.schema).parquet(table_path)
            if exists(spark, table_path)
            else empty_df
        )
        return cls(root, ending, files_df, hidden_count)

    def empty_files(self) -> DataFrame:
        """Return the ``file`` paths of zero-byte files, for which ``read`` produces no rows."""
        return self.files.filter(col("size") == 0).select("file")

    def read(
        self, file_format: str, schema: str | None = None, **options: str | bool
    ) -> DataFrame:
        """Read the files with a Spark data source, adding the source ``file`` and its ``size`` to each row."""
        spark = self.files.sparkSession
        dir_options = {"recursiveFileLookup": True, "pathGlobFilter": f"*{self.ending}"}

        def scan(
            paths: list[str], file_col: Column, **extra_options: str | bool
        ) -> DataFrame:
            df = spark.read.load(paths, file_format, schema, **options, **extra_options)
            return df.withColumns(
                {"file": file_col, "size": col("_metadata.file_size")}
            )

        def scan_via_viewfs(
            hidden_paths: Sequence[str], **extra_options: str | bool
        ) -> DataFrame:
            mount = uuid.uuid4().hex
            root_uri = qualify_path(spark, self.root).rstrip("/")
            # Link names hex-encode their target path, as Spark lowercases the option keys it passes to Hadoop.
            links = {
                f"{path.encode().hex()}-{self.ending.lower()}": quote(path)
                for path in hidden_paths
            }
            conf = {
                f"fs.viewfs.mounttable.{mount}.link./{link}": f"{root_uri}/{links[link]}"
                for link in links
            }
            conf |= {
                "fs.viewfs.impl.disable.cache": True,
                "fs.viewfs.enable.inner.cache": False,
            }
            link_target = unhex(substring_index(_relative_path(0), "-", 1)).cast(
                "string"
            )
            file_col = concat(
                link_target, regexp_replace(_relative_path(0), "^[^/]*", "")
            )
            return scan(
                [f"viewfs://{mount}/{link}" for link in links],
                file_col,
                **conf,
                **extra_options,
            )

        scans = [
            scan(
                [self.root], _relative_path(path_depth(spark, self.root)), **dir_options
            )
        ]
        is_folder = (col("hidden_by") != col("file")).alias("is_folder")
        hidden_df = (
            self.files.dropna()
            .select("hidden_by", is_folder)
            .distinct()
            .sort("is_folder", "hidden_by")
        )
        hidden_rows = hidden_df.toLocalIterator() if self.hidden else []
        for is_dir, rows in groupby(hidden_rows, attrgetter("is_folder")):
            for paths in batched((row.hidden_by for row in rows), LINKS_PER_SCAN):
                scans.append(scan_via_viewfs(paths, **(dir_options if is_dir else {})))
        return reduce(lambda acc, df: acc.union(df), scans)


def _relative_path(depth: int) -> Column:
    """Return each row's source file path without its scheme, host and first ``depth`` segments."""
    prefix_pattern = f"^[^:]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/"
    return decode_path(regexp_replace("_metadata.file_path", prefix_pattern, ""))


def _is_hidden(name: str, is_dir: bool) -> bool:
    """Return whether Spark skips this name when listing files.

    Spark treats ``_a=b`` as a partition, and descends into directories named like Parquet summary files.
    """
    if is_dir and name.startswith(("_metadata", "_common_metadata")):
        return False
    return (
        name[0] == "."
        or (name[0] == "_" and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _walk(spark: SparkSession, root: str, ending: str) -> Iterator[dict]:
    stack = [("", None)]
    while stack:
        folder, parent_hidden_by = stack.pop()
        for name, size, is_dir in list_folder(spark, f"{root}/{folder}"):
            hidden_by = folder + name if _is_hidden(name, is_dir) else parent_hidden_by
            if is_dir:
                stack.append((f"{folder}{name}/", hidden_by))
            elif name.endswith(ending):
                yield {"file": folder + name, "size": size, "hidden_by": hidden_by}

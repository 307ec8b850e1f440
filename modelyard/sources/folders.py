"""File system helpers for checkpoints, job output and small settings files on shared storage.

Paths are resolved through the session's Hadoop file systems, so local, HDFS and object store paths all work.
These helpers never overwrite or delete data written by an earlier run.
"""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
OUTPUT_DIR_KEY = "spark.modelyard.output.dir"
SETTINGS_FILE = "settings.json"
ENTRIES_PER_FETCH = 10_000


class _ScratchRegistry:
    """Tracks the scratch directories created in the innermost active ``scratch_scope``, if any."""

    def __init__(self) -> None:
        self.current: ContextVar[list[str] | None] = ContextVar("scratch", default=None)

    def note(self, path: str) -> None:
        if (tracked_paths := self.current.get()) is not None:
            tracked_paths.append(path)

    def __reduce__(self) -> tuple:
        # Classes serialised to executors reference this module, and a ContextVar cannot be pickled.
        return type(self), ()


_scratch_registry = _ScratchRegistry()


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="modelyard-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, truncating its lineage. The data survives executor loss."""
    checkpoint_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _scratch_registry.note(
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def materialise_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with ``materialise`` and immediately clean up its shuffle files.

    Spark would otherwise keep them until the driver runs garbage collection, regardless of disk usage.
    """
    # Use a separate query plan so that no other action can depend on these shuffles.
    isolated_df = rows.select("*")
    checkpointed_df = materialise(isolated_df)
    rdd = isolated_df._jdf.queryExecution().toRdd()
    # Traverse the full lineage first: Spark only cleans dependencies that have already been resolved.
    rdd.toDebugString()
    rdd.cleanShuffleDependencies(True)
    return checkpointed_df


def new_output_folder(spark: SparkSession, job: str) -> str:
    """Return a unique path for a job run, under ``spark.modelyard.output.dir`` or the checkpoint directory."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None) or checkpoint_folder(spark)
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def path_depth(spark: SparkSession, path: str) -> int:
    """Return the depth of a path relative to the root of its file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def list_folder(spark: SparkSession, folder: str) -> Iterator[tuple[str, int, bool]]:
    """Yield ``(name, size, is_dir)`` for every entry in a directory, including hidden ones.

    Py4J calls are expensive, so entries are fetched in batches, with one delimited string per attribute.
    """
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    commons = spark._jvm.org.apache.commons
    collections4 = commons.collections4
    join = commons.lang3.StringUtils.join
    statuses = collections4.IteratorUtils.toList(
        collections4.IteratorUtils.getIterator(fs.listStatus(hadoop_path))
    )
    getters = [
        _jvm_getter(spark, "FileStatus", name)
        for name in ("getPath", "getLen", "isDirectory")
    ]
    for start in range(0, count := len(statuses), ENTRIES_PER_FETCH):
        batch = statuses.subList(start, min(start + ENTRIES_PER_FETCH, count))
        paths, sizes, dir_flags = (
            collections4.CollectionUtils.collect(batch, getter) for getter in getters
        )
        names = collections4.CollectionUtils.collect(
            paths, _jvm_getter(spark, "Path", "getName")
        )
        columns = (join(column, "/").split("/") for column in (names, sizes, dir_flags))
        yield from (
            (name, int(size), dir_flag == "true")
            for name, size, dir_flag in zip(*columns)
        )


def _jvm_getter(spark: SparkSession, hadoop_class: str, method: str):
    """Wrap a no-argument method in a ``Transformer`` that can be mapped over a list inside the JVM."""
    owner_class, transformer_class = (
        getattr(spark._jvm, f"org.apache.{name}")._java_lang_class
        for name in (f"hadoop.fs.{hadoop_class}", "commons.collections4.Transformer")
    )
    invoke_pkg = spark._jvm.java.lang.invoke
    handle = invoke_pkg.MethodHandles.publicLookup().unreflect(
        owner_class.getMethod(method, None)
    )
    return invoke_pkg.MethodHandleProxies.asInterfaceInstance(transformer_class, handle)


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted entry names that start with ``prefix``, or an empty list if ``folder`` is missing."""
    entries = list_folder(spark, folder) if exists(spark, folder) else []
    return sorted(name for name, _, _ in entries if name.startswith(prefix))


def ensure_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory if it does not exist and return its URI, resolved through any mount table."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return fs.resolvePath(hadoop_path).toUri().toASCIIString()


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a directory. Use only on uniquely named directories created by the current run."""
    fs, hadoop_path = _get_fs_and_path(spark, own_folder)
    fs.delete(hadoop_path, True)


def rename_if_absent(spark: SparkSession, staged: str, target: str) -> bool:
    """Rename a staged file or directory to ``target``. Return False if ``target`` already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        return False
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, staged)[1], target_path):
        raise OSError(f"could not rename {staged} to {target}")
    return True


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under ``parent`` that readers ignore, and delete it on exit."""
    staged = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        yield staged
    finally:
        _delete_folder(spark, staged)


@contextmanager
def tentative_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique path under ``parent``, and delete it if the block raises an exception."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"
    try:
        yield folder
    except Exception:
        _delete_folder(spark, folder)
        raise


def read_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read a small file into memory. Raise ``ValueError`` if it exceeds ``max_bytes``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(f"{path} is larger than {max_bytes} bytes")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Atomically write a small file. Raise ``FileExistsError`` if it already exists."""
    with staging_folder(spark, folder) as staged:
        fs, hadoop_path = _get_fs_and_path(spark, f"{staged}/{name}")
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not rename_if_absent(spark, f"{staged}/{name}", f"{folder}/{name}"):
            raise FileExistsError(f"{folder} already has a {name}")


def write_settings(spark: SparkSession, folder: str, settings: dict) -> None:
    """Write a directory's settings file. Call this last, as the file is also the completion marker."""
    write_bytes(spark, folder, SETTINGS_FILE, json.dumps(settings, indent=1).encode())


def read_settings(spark: SparkSession, folder: str) -> dict:
    """Read the settings file written by ``write_settings``."""
    return json.loads(read_bytes(spark, f"{folder}/{SETTINGS_FILE}", max_bytes=1 << 24))


def store_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory for the current run's temporary data."""
    path = f"{checkpoint_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    _scratch_registry.note(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the checkpoints and scratch paths created in the block on exit. Write out any results first."""
    tracked_paths: list[str] = []
    token = _scratch_registry.current.set(tracked_paths)
    try:
        yield
    finally:
        _scratch_registry.current.reset(token)
        for path in tracked_paths:
            _delete_folder(spark, path)


class ScratchSlot:
    """Scratch storage for a repeatedly recomputed result, retaining only the latest version."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: list[str] = []

    @contextmanager
    def refill(self) -> Iterator[None]:
        """Delete the previous refill's checkpoints and scratch paths, and keep new ones until the next."""
        while self._made:
            _delete_folder(self._spark, self._made.pop())
        token = _scratch_registry.current.set(self._made)
        try:
            yield
        finally:
            _scratch_registry.current.reset(token)
            for path in self._made:
                _scratch_registry.note(path)


def scratch_table(rows: DataFrame) -> DataFrame:
    """Like ``materialise``, but write Parquet for compression and downstream column pruning."""
    return store_table(rows, scratch_path(rows.sparkSession, "table"))

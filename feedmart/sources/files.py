"""Distributed listing, reading and writing of directory trees of small files.

Spark's built-in file sources hold the full listing on the driver, hide names that start with `_` or `.`, skip empty
files and give no control over output file names. None of that suits a lake with one file per message, so this module
represents paths as rows and opens them in tasks through `pyarrow.fs`.
"""

import errno
import posixpath
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from feedmart.session import pickle_module_by_value, task_count
from feedmart.sources.hadoop import HadoopPath

pickle_module_by_value(__name__)

_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "byte_count": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
# Object stores write files atomically and do not require directories to be created.
_OBJECT_STORES = ("s3", "gcs")
_MAX_CONCURRENT_REQUESTS = 16
_ENTRIES_PER_BATCH = 10_000
_FILES_PER_BATCH = 256
_RETRY_DELAYS = (0.05, 0.5)


class FileTree:
    """Per-task access to the files under a root directory."""

    def __init__(self, uri: str):
        self._fs, root = fs.FileSystem.from_uri(uri)
        self._root = root.rstrip("/") + "/"

    def each(self, func: Callable, *iterables: Iterable) -> list:
        """Map `func` over files, using a thread pool on remote file systems."""
        if self._fs.type_name == "local":
            return list(map(func, *iterables))
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            return list(pool.map(func, *iterables))

    def entries(self, folder: str, recursive: bool = False) -> Iterator[dict]:
        for info in self._fs.get_file_info(
            fs.FileSelector(self._root + folder, recursive=recursive)
        ):
            yield {
                "file_path": info.path[len(self._root) :],
                "is_folder": info.type == fs.FileType.Directory,
                "byte_count": info.size,
                "modified_at": info.mtime_ns and info.mtime_ns // 1_000,
            }

    def read(self, path: str | None) -> bytes | None:
        """Return a file's bytes, or None if it does not exist. Other errors propagate so that Spark retries."""
        if not _is_safe_relative_path(path):
            return None
        try:
            with self._fs.open_input_file(self._root + path) as file:
                return file.read()
        except OSError as error:
            if (
                error.errno != errno.ENAMETOOLONG
                and self._fs.get_file_info(self._root + path).is_file
            ):
                raise
            return None

    def write(self, path: str, content: bytes) -> str | None:
        """Write a file atomically with retries. Return None on success or an error message on failure.

        The write is skipped if the content is unchanged, which preserves the file's modification time.
        """
        if not _is_safe_relative_path(path):
            return "the path names no file below the root"
        put = (
            self._put if self._fs.type_name in _OBJECT_STORES else self._put_and_rename
        )
        for delay in (*_RETRY_DELAYS, None):
            try:
                if (
                    self._fs.get_file_info(self._root + path).size != len(content)
                    or self.read(path) != content
                ):
                    put(self._root + path, content)
                return None
            except OSError as error:
                if delay is None:
                    return str(error)
                time.sleep(delay)

    def _put(self, target: str, content: bytes) -> None:
        with self._fs.open_output_stream(target, compression=None) as stream:
            stream.write(content)

    def _put_and_rename(self, target: str, content: bytes) -> None:
        folder = posixpath.dirname(target)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
        self._fs.create_dir(folder)
        try:
            self._put(temp_path, content)
            self._fs.move(temp_path, target)
        except OSError:
            with suppress(OSError):
                self._fs.delete_file(temp_path)
            raise


def _is_safe_relative_path(path: str | None) -> bool:
    return (
        path is not None
        and "\0" not in path
        and {"", ".", ".."}.isdisjoint(path.split("/"))
    )


def _force_repartition(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all tasks. Hashing prevents Spark from reusing an earlier, possibly coalesced shuffle."""
    return df.repartition(task_count(df.sparkSession), xxhash64(*columns))


def list_files(
    spark: SparkSession, root: str, top_level_filter: Column | None = None
) -> DataFrame:
    """Return `file_path`, `byte_count` and `modified_at` for every file under `root`, without opening any.

    The driver lists only the root, which has one folder per day; `top_level_filter` prunes its entries by `file_path`.
    Tasks list the next level, which is then repartitioned so that a skewed day is split by channel.
    """
    uri = HadoopPath(spark, root).uri
    entries = spark.createDataFrame(
        pa.Table.from_pylist(list(FileTree(uri).entries("")), _ENTRY_SCHEMA)
    )
    if top_level_filter is not None:
        entries = entries.filter(top_level_filter)
    schema = entries.schema
    entries = _force_repartition(
        entries.mapInArrow(partial(_list_folders, uri, False), schema), "file_path"
    )
    return (
        entries.mapInArrow(partial(_list_folders, uri, True), schema)
        .filter("not is_folder")
        .drop("is_folder")
    )


def _list_folders(
    uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tree, buffer = FileTree(uri), []
    for batch in batches:
        for entry in batch.to_pylist():
            for child in (
                tree.entries(entry["file_path"], recursive)
                if entry["is_folder"]
                else [entry]
            ):
                buffer.append(child)
                if len(buffer) == _ENTRIES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, _ENTRY_SCHEMA)
                    buffer = []
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _ENTRY_SCHEMA)


def read_files(df: DataFrame, root: str, path: Column) -> DataFrame:
    """Add `file_bytes` with the content of each row's `path` under `root`, or null if the file does not exist."""
    uri = HadoopPath(df.sparkSession, root).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = FileTree(uri)
        for batch in batches:
            for start in range(0, batch.num_rows, _FILES_PER_BATCH):
                chunk = batch.slice(start, _FILES_PER_BATCH)
                contents = tree.each(tree.read, chunk["_path"].to_pylist())
                yield chunk.drop_columns(["_path"]).append_column(
                    "file_bytes", pa.array(contents, pa.binary())
                )

    schema = StructType([*df.schema, StructField("file_bytes", BinaryType())])
    return (
        _force_repartition(df, *df.columns)
        .withColumn("_path", path)
        .mapInArrow(read_partition, schema)
    )


def write_files(files: DataFrame, root: str, keep_going: bool = False) -> DataFrame:
    """Lazily write each row's `file_bytes` to its `file_path` under `root`. An action triggers the writes.

    The result replaces `file_bytes` with `write_error`. A write error fails the task unless `keep_going` is set.
    Rows with null bytes write nothing and count as errors. Writes are idempotent, so task retries are safe.
    """
    uri = HadoopPath(files.sparkSession, root).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = FileTree(uri)

        def write_file(path: str, content: bytes | None) -> str | None:
            error = (
                "there is nothing to write"
                if content is None
                else tree.write(path, content)
            )
            if error and not keep_going:
                raise OSError(f"cannot write {path!r}: {error}")
            return error

        for batch in batches:
            errors = tree.each(
                write_file,
                batch["file_path"].to_pylist(),
                batch["file_bytes"].to_pylist(),
            )
            yield batch.drop_columns(["file_bytes"]).append_column(
                "write_error", pa.array(errors, pa.string())
            )

    schema = StructType(
        [*files.drop("file_bytes").schema, StructField("write_error", StringType())]
    )
    return _force_repartition(files, "file_path").mapInArrow(write_partition, schema)

"""Read a directory with any number of small files into one row per file.

Spark's file sources collect the full listing on the driver and launch a task for every few dozen
files, which does not scale to millions of files. Here the listing is a DataFrame: tasks traverse
the directories, a shuffle distributes the files evenly, and each task reads thousands of them.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from hourline.functions.values import text
from hourline.operators.frames import create_local_dataframe
from hourline.sources.files import list_scanned_files, decode_file_uri
from hourline.workspace import resolve_uri, materialize

FILES_PER_TASK = 4096
BATCH_BYTES = 4 * 2**20

# Repartition the listing after each level down to this depth. Below it, tasks list recursively.
_DISTRIBUTED_LISTING_DEPTH = 3
_ENTRY_SCHEMA = pa.schema(
    {"location": pa.string(), "is_file": pa.bool_(), "millis": pa.int64()}
)
_CONTENT_SCHEMA = _ENTRY_SCHEMA.append(pa.field("content", pa.binary()))

log = logging.getLogger(__name__)


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path`, `modified` time and `content` of every file under a directory.

    Empty files are included, with a null `modified`. Hidden files and directories are skipped.
    Falls back to Spark's reader for paths Arrow cannot open, such as globs or Hadoop-only mounts.
    """
    uri = resolve_uri(spark, folder)
    if (resolved := _resolve_folder(uri)) is None:
        log.warning(
            "Tasks cannot list %s themselves; its whole listing is held in memory",
            folder,
        )
        return _read_with_spark(spark, folder)
    filesystem, root = resolved
    files = materialize(_list_files(spark, filesystem, root))
    num_partitions = max(
        math.ceil(files.count() / FILES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    repartitioned = files.repartition(num_partitions, "location")
    relative_path = f"substring(location, {len(root.rstrip('/')) + 1})"
    return repartitioned.mapInArrow(
        partial(_read_file_contents, filesystem), from_arrow_schema(_CONTENT_SCHEMA)
    ).selectExpr(
        f"concat({decode_file_uri(text(uri.rstrip('/')))}, {relative_path}) AS path",
        "IF(length(content) = 0, NULL, timestamp_millis(millis)) AS modified",
        "content",
    )


def _resolve_folder(uri: str) -> tuple[FileSystem, str] | None:
    try:
        filesystem, root = FileSystem.from_uri(uri)
        is_folder = filesystem.get_file_info(root).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return None
    return (filesystem, root) if is_folder else None


def _list_files(spark: SparkSession, filesystem: FileSystem, root: str) -> DataFrame:
    schema = from_arrow_schema(_ENTRY_SCHEMA)
    cores = spark.sparkContext.defaultParallelism
    entries = create_local_dataframe(
        spark, [(root, False, None)], schema.simpleString()
    )
    for _ in range(_DISTRIBUTED_LISTING_DEPTH):
        entries = entries.mapInArrow(
            partial(_expand_directories, filesystem, False), schema
        )
        entries = entries.repartition(cores, "location")
    return entries.mapInArrow(partial(_expand_directories, filesystem, True), schema)


def _expand_directories(
    filesystem: FileSystem, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass file entries through and replace each directory entry with its contents."""
    for batch in batches:
        yield batch.filter(batch["is_file"])
        folders = batch["location"].filter(pc.invert(batch["is_file"])).to_pylist()
        children = (
            {
                "location": e.path,
                "is_file": e.is_file,
                "millis": e.mtime_ns and e.mtime_ns // 10**6,
            }
            for folder in folders
            for e in _walk(filesystem, folder, recursive)
        )
        for entries in batched(children, FILES_PER_TASK):
            yield pa.RecordBatch.from_pylist(list(entries), _ENTRY_SCHEMA)


def _walk(filesystem: FileSystem, folder: str, recursive: bool) -> Iterator[FileInfo]:
    for entry in filesystem.get_file_info(FileSelector(folder)):
        if _is_hidden(entry.base_name):
            continue
        if entry.type == FileType.Directory and recursive:
            yield from _walk(filesystem, entry.path, recursive)
        elif entry.type in (FileType.Directory, FileType.File):
            yield entry


def _is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip this name: a marker, checksum or in-progress copy."""
    is_marker = name.startswith("_") and "=" not in name
    return is_marker or name.startswith(".") or name.endswith("._COPYING_")


def _read_file_contents(
    filesystem: FileSystem, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with filesystem.open_input_file(entry["location"]) as file:
            content = file.read()
        buffer.append(entry | {"content": content})
        buffered_bytes += len(content)
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _CONTENT_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _CONTENT_SCHEMA)


def _read_with_spark(spark: SparkSession, folder: str) -> DataFrame:
    scan = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    non_empty_files = scan.selectExpr(
        f"{decode_file_uri()} AS path", "modificationTime AS modified", "content"
    )
    empty_files = list_scanned_files(scan).join(non_empty_files, "path", "left_anti")
    return non_empty_files.unionByName(
        empty_files.selectExpr("path", "X'' AS content"), allowMissingColumns=True
    )

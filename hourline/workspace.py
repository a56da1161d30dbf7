"""Shared storage for intermediate tables, and filesystem utilities for the jobs.

Intermediate results are written under `spark.checkpoint.dir`, so they survive executor loss.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_SUCCESS"
COMMIT_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Snappy compresses small pages poorly, and higher zstd levels slow down writes.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_STAGED_PATHS: ContextVar[list[str]] = ContextVar("staged")


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared storage root. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="hourline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared storage root."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_shared_root(spark)}/hourline-{app_id}/{prefix}-{uuid.uuid4().hex[:12]}"
    )


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output directory: `out_dir` if given, otherwise a new staging path."""
    return out_dir.rstrip("/") if out_dir else new_staging_path(spark, "output")


def write_table(
    df: DataFrame, path: str, dictionary: bool = True, page_rows: int | None = None
) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and return a DataFrame that reads it back.

    High-cardinality values write faster with `dictionary` encoding disabled. Filtered scans skip
    whole pages, so a small `page_rows` improves data skipping on sorted data.
    """
    writer = df.write.option("parquet.enable.dictionary", dictionary)
    if page_rows:
        writer = writer.option("parquet.page.row.count.limit", page_rows).options(
            **_COMPRESSION_OPTIONS
        )
    writer.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(
    df: DataFrame, dictionary: bool = True, page_rows: int | None = None
) -> DataFrame:
    """Materialize `df` as Parquet to avoid recomputation and truncate its lineage.

    The data is written to a new staging directory, which is deleted when the application exits.
    """
    staging_dir = new_staging_path(df.sparkSession, "stage")
    _STAGED_PATHS.get([]).append(staging_dir)
    staged_df = write_table(df, staging_dir, dictionary, page_rows)
    filesystem, hadoop_path = _get_filesystem_and_path(df.sparkSession, staging_dir)
    filesystem.deleteOnExit(hadoop_path)
    return staged_df


@contextmanager
def releasing_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete data written by `materialize` in this block, invalidating its DataFrames."""
    staging_dirs: list[str] = []
    token = _STAGED_PATHS.set(staging_dirs)
    try:
        yield
    finally:
        _STAGED_PATHS.reset(token)
        for staging_dir in staging_dirs:
            filesystem, hadoop_path = _get_filesystem_and_path(spark, staging_dir)
            filesystem.delete(hadoop_path, True)
            filesystem.cancelDeleteOnExit(hadoop_path)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any]
) -> tuple[Any, ...]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    get_shared_root(spark)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return tuple(future.result() for future in futures)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI that Spark resolves `path` to."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether a write to `directory` using `COMMIT_MARKER_OPTIONS` has completed."""
    return exists(spark, f"{directory}/{COMMIT_MARKER}")


def find(spark: SparkSession, directory: str, *patterns: str) -> list[tuple[str, ...]]:
    """Match one glob per level under `directory` and return sorted tuples of path components."""
    hadoop = spark._jvm.org.apache.hadoop
    filesystem, matches = _get_filesystem_and_path(spark, directory)
    if not filesystem.exists(matches):
        return []
    for pattern in patterns:
        statuses = filesystem.listStatus(matches, hadoop.fs.GlobFilter(pattern))
        matches = hadoop.fs.FileUtil.stat2Paths(statuses)
    return sorted(
        tuple(path.split("/")[-len(patterns) :])
        for path in _java_array_to_strings(spark, matches)
    )


def input_files(df: DataFrame) -> list[str]:
    """Return the URIs of the input files that Spark listed for `df`."""
    return _java_array_to_strings(df.sparkSession, df._jdf.inputFiles())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    filesystem, temp_path = _get_filesystem_and_path(spark, f"{path}.draft")
    with closing(filesystem.create(temp_path, True)) as stream:
        stream.write(text.encode())
    _rename(spark, f"{path}.draft", path)


def change_suffix(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Change the suffix of the part files that Spark has just written to `directory`."""
    for (name,) in find(spark, directory, f"part-*{old_suffix}"):
        _rename(
            spark,
            f"{directory}/{name}",
            f"{directory}/{name.removesuffix(old_suffix)}{new_suffix}",
        )


def _java_array_to_strings(spark: SparkSession, java_array: Any) -> list[str]:
    """Convert a Java array via one joined string, avoiding several Py4J calls per element."""
    joined = spark._jvm.scala.Predef.genericWrapArray(java_array).mkString("\n")
    return joined.split("\n") if joined else []


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    (filesystem, src_path), (_, dst_path) = _get_filesystem_and_path(
        spark, src
    ), _get_filesystem_and_path(spark, dst)
    if not filesystem.rename(src_path, dst_path):
        raise OSError(f"Could not rename {src} to {dst}")


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

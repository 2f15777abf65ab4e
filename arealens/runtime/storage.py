"""Shared storage for intermediate tables, and Hadoop file system helpers."""

from __future__ import annotations

import atexit
import json
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from arealens.runtime.session import is_local

COMMIT_MARKER = "_COMMITTED"

# A table directory contains part files, partition directories and hidden marker files.
_TABLE_ENTRY_PATTERN = re.compile(r"part-|[^=]+=|[._]")
_MAX_SIZE_ESTIMATE = 1 << 256


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder that lasts as long
    as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="arealens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if ``path`` contains anything other than a table written by Spark."""
    for name in list_child_names(spark, path):
        if not _TABLE_ENTRY_PATTERN.match(name):
            raise FileExistsError(
                f"{path} is not a table that Spark wrote: it holds {name}."
            )


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` contains only table files."""
    require_safe_to_overwrite(df.sparkSession, path)
    # Static mode also deletes existing partitions for which the new data has no rows.
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any existing table, and read it back."""
    overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Truncate lineage by staging ``df`` in shared storage, where it survives executor loss."""
    return store(df, new_temp_path(df.sparkSession, "stage"))


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in row format: faster to write than ``stage``, but without column pruning.

    With ``spark.cleaner.referenceTracking.cleanCheckpoints``, Spark deletes it once unreferenced.
    """
    checkpoint_dir = get_shared_folder(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return _with_bounded_estimate(df.checkpoint())


def list_child_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the entry names in ``folder`` in arbitrary order, or nothing if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if fs.exists(path):
        yield from (status.getPath().getName() for status in fs.listStatus(path))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists. Supports any Hadoop-compatible file system."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def find_file(spark: SparkSession, location: str) -> tuple[str, int] | None:
    """Return a file's fully qualified path and size in bytes, or None if there is no such file."""
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.isFile(path):
        return None
    status = fs.getFileStatus(path)
    return status.getPath().toString(), status.getLen()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths of the files and directories matching a path or glob."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    if not (matches := fs.globStatus(path)):
        raise FileNotFoundError(f"Nothing matches {pattern}.")
    return [status.getPath().toString() for status in matches]


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if it does not exist and return its fully qualified path."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory without overwriting an existing target."""
    fs, path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(path.getParent())
    if fs.exists(path) or not fs.rename(_resolve_hadoop_path(spark, source)[1], path):
        raise OSError(f"Could not move {source} to {target}.")


def write_json(spark: SparkSession, location: str, content: dict) -> None:
    """Atomically create a small JSON file by writing to a temporary path and renaming it."""
    temp_path = f"{location}.{uuid.uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(path)) as stream:
        stream.write(json.dumps(content, indent=2).encode())
    move(spark, temp_path, location)


def read_json(spark: SparkSession, location: str) -> dict:
    """Read a JSON file written by :func:`write_json`."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.open(path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def commit(spark: SparkSession, folder: str) -> None:
    """Create the commit marker that flags ``folder`` as completely written."""
    fs, path = _resolve_hadoop_path(spark, f"{folder}/{COMMIT_MARKER}")
    fs.create(path).close()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a commit marker, which an interrupted write would lack."""
    return exists(spark, f"{folder}/{COMMIT_MARKER}")


def _with_bounded_estimate(table: DataFrame) -> DataFrame:
    """Reset a checkpoint's size estimate if it exceeds ``_MAX_SIZE_ESTIMATE``.

    A checkpoint inherits its plan's estimate, and joins multiply estimates. In a loop, the number
    of digits grows exponentially until planning an iteration takes far longer than running it.
    """
    plan = table._jdf.queryExecution().logical()
    spark = table.sparkSession
    if int(str(plan.stats().sizeInBytes())) <= _MAX_SIZE_ESTIMATE:
        return table
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        plan.rdd(), table._jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

"""Write output tables. Each table is a directory of part files that is overwritten on rerun.

The tables in a bundle are published as one unit. A run stages them in its own directory under
``root/_runs``, then commits by writing its manifest, which makes it the current run. It then moves
all replaced tables out of ``root`` before moving any new ones in. Even if a run is interrupted,
``root`` never mixes two runs, and :func:`read_bundle` sees one complete run. Concurrent writers
to the same directory are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from arealens.functions.sql import quote
from arealens.operators.cleaning import columns_of_type
from arealens.runtime import storage
from arealens.runtime.storage import exists, overwrite_writer
from arealens.runtime.tasks import run_concurrently

Tables = Mapping[str, Callable[[], DataFrame] | None]

RUNS = "_runs"
MANIFEST = "manifest.json"


def write_csv(df: DataFrame, path: str) -> None:
    """Write RFC 4180 CSV with a header in every part file, preserving string values exactly."""
    time_casts = {
        name: expr(f"string({quote(name)})") for name in columns_of_type(df, "time")
    }
    overwrite_writer(df.withColumns(time_casts), path).csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet. Partitioned output is rebalanced to avoid small or skewed files."""
    df = df.hint("rebalance", *partition_by) if partition_by else df
    overwrite_writer(df, path).parquet(path, partitionBy=list(partition_by) or None)


def write_bundle(
    spark: SparkSession, tables: Tables, root: str, partition_by: Sequence[str] = ()
) -> None:
    """Write tables concurrently with :meth:`Run.write` and publish them as ``root/<name>``."""
    with publishing(spark, root) as run:
        run.write(tables, partition_by)


@contextmanager
def publishing(spark: SparkSession, root: str) -> Iterator[Run]:
    """Yield a new run and publish its tables together if the block exits without an error."""
    if current := _current_run(spark, root):
        current.install()
    run = Run(spark, root, max(_list_run_numbers(spark, root), default=0) + 1)
    yield run
    run.commit()
    run.install()


def read_bundle(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read all tables of the latest committed run, keyed by name, with their original schemas.

    Each DataFrame is pinned to that run's files, so reads fail once a later run replaces them.
    """
    while run := _current_run(spark, root):
        tables = {name: run.read(name) for name in run.schemas}
        if _current_run(spark, root).number == run.number:
            return tables
    raise FileNotFoundError(f"No run has finished in {root}.")


def obsolete_folders(spark: SparkSession, root: str) -> list[str]:
    """List the directories of replaced tables and interrupted runs that are safe to delete."""
    if not (current := _current_run(spark, root)):
        return []
    old_dirs = [
        Run(spark, root, n).folder
        for n in _list_run_numbers(spark, root)
        if n < current.number
    ]
    replaced_dir = f"{current.folder}/replaced"
    is_deletable = storage.is_committed(spark, current.folder) and exists(
        spark, replaced_dir
    )
    return old_dirs + [replaced_dir] * is_deletable


class Run:
    """One attempt to publish a bundle. ``schemas`` maps each written table's name to its schema."""

    def __init__(self, spark: SparkSession, root: str, number: int):
        self.spark = spark
        self.root = root
        self.number = number
        self.folder = f"{root}/{RUNS}/{number:010d}"
        self.manifest = f"{self.folder}/{MANIFEST}"
        self.schemas: dict[str, dict] = {}
        self.replaces: list[str] = []

    def write(self, tables: Tables, partition_by: Sequence[str] = ()) -> None:
        """Build and write tables concurrently, as CSV if the name ends in ``.csv``, else Parquet.

        With ``partition_by``, Parquet tables are partitioned but still read as a single table.
        A table mapped to None is skipped, or replaced with an empty table if it already exists.
        """
        run_concurrently(
            self.spark,
            *(partial(self._write, *x, partition_by) for x in tables.items()),
        )

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back so that downstream tables in the run can reuse it."""
        self._write(name, lambda: df, partition_by)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read a table from this run's staging directory, or from the root if it has been moved."""
        path = f"{self.folder}/tables/{name}"
        path = path if exists(self.spark, path) else f"{self.root}/{name}"
        reader = self.spark.read.schema(StructType.fromJson(self.schemas[name]))
        if name.endswith(".csv"):
            return reader.csv(path, header=True, escape='"', multiLine=True)
        return reader.parquet(path)

    def commit(self) -> None:
        """Write the manifest, making this the current run."""
        self.replaces = [
            x for x in self.schemas if exists(self.spark, f"{self.root}/{x}")
        ]
        manifest = {"schemas": self.schemas, "replaces": self.replaces}
        storage.write_json(self.spark, self.manifest, manifest)

    def install(self) -> None:
        """Swap the staged tables into the root, resuming if a previous attempt was interrupted."""
        if storage.is_committed(self.spark, self.folder):
            return
        moves = [
            (f"{self.root}/{x}", f"{self.folder}/replaced/{x}") for x in self.replaces
        ]
        moves += [
            (f"{self.folder}/tables/{x}", f"{self.root}/{x}") for x in self.schemas
        ]
        for source, target in moves:
            if exists(self.spark, source) and not exists(self.spark, target):
                storage.move(self.spark, source, target)
        storage.commit(self.spark, self.folder)

    def _write(
        self,
        name: str,
        build_fn: Callable[[], DataFrame] | None,
        partition_by: Sequence[str],
    ) -> None:
        storage.require_safe_to_overwrite(self.spark, f"{self.root}/{name}")
        if build_fn:
            df = build_fn()
        elif exists(self.spark, f"{self.root}/{name}"):
            columns = (f"'' AS {column}" for column in ("skipped", *partition_by))
            df = self.spark.range(0).selectExpr(*columns)
        else:
            return
        if name.endswith(".csv"):
            write_csv(df, f"{self.folder}/tables/{name}")
        else:
            write_parquet(df, f"{self.folder}/tables/{name}", partition_by)
        self.schemas[name] = df.schema.jsonValue()


def _list_run_numbers(spark: SparkSession, root: str) -> list[int]:
    names = storage.list_child_names(spark, f"{root}/{RUNS}")
    return sorted(int(name) for name in names if name.isdigit())


def _current_run(spark: SparkSession, root: str) -> Run | None:
    for run in (
        Run(spark, root, number) for number in reversed(_list_run_numbers(spark, root))
    ):
        if exists(spark, run.manifest):
            manifest = storage.read_json(spark, run.manifest)
            run.schemas, run.replaces = manifest["schemas"], manifest["replaces"]
            return run
    return None

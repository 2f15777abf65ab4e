"""Arrow-based helpers for running Python on executors, and utilities for concurrent Spark jobs."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from itertools import islice
from threading import Lock
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import arealens
from arealens.functions.sql import quote

MAX_CONCURRENT_JOBS = 16
CHUNK_BYTES = 16 << 20

Result = TypeVar("Result")


def register_pickle_by_value() -> None:
    """Pickle this package's code by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(arealens)


register_pickle_by_value()


def apply_to_groups(
    cells: DataFrame,
    by: Sequence[str],
    func: Callable[[pa.Table], Iterable[dict]],
    schema: str,
    heavy: bool = False,
) -> DataFrame:
    """Apply ``func`` to each group and prepend the ``by`` columns to the rows it returns.

    ``cells`` must be pre-aggregated to a bounded number of rows per group (moments or grid cells,
    never raw rows). Set ``heavy`` to repartition the groups across all cores regardless of size.
    """
    group_func, output_schema = _wrap_with_group_keys(cells, by, func, schema)
    if heavy and by:
        cells = cells.repartition(
            cells.sparkSession.sparkContext.defaultParallelism, *by
        )
    return cells.groupBy(*by).applyInArrow(
        lambda group: group_func(group), output_schema
    )


def apply_to_cogroups(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each cogroup whose key is present in both DataFrames.

    Like :func:`apply_to_groups` with ``heavy=True``; both sides need bounded group sizes.
    """
    group_func, output_schema = _wrap_with_group_keys(left, by, func, schema)
    num_partitions = 2 * left.sparkSession.sparkContext.defaultParallelism
    # Re-alias the columns to avoid an ambiguous self-join error when both sides share a source.
    left, right = (df.toDF(*df.columns) for df in (left, right))
    left, right = (
        df.repartition(num_partitions, *by).groupBy(*by) for df in (left, right)
    )
    return left.cogroup(right).applyInArrow(
        lambda lhs, rhs: group_func(lhs, rhs), output_schema
    )


def reduce_chunks(
    df: DataFrame,
    by: Sequence[str],
    cols: Sequence[str],
    reducer: Callable[..., dict[str, np.ndarray]],
    schema: str,
    keyed: bool = False,
) -> DataFrame:
    """Run a map-side aggregation in NumPy, for pairwise statistics over many columns.

    ``reducer`` receives one group's rows from one chunk of a partition, as a matrix with NaN for
    missing values. It returns columns of partial aggregates for Spark to merge later; a 2-D array
    becomes an array column. If ``keyed`` is set, ``reducer`` also receives the group keys.
    """
    output_schema = StructType(
        [df.schema[key] for key in by] + StructType.fromDDL(schema).fields
    )
    arrow_schema = to_arrow_schema(output_schema)

    def reduce_group(rows: np.ndarray, keys: dict) -> dict[str, np.ndarray]:
        return reducer(rows, keys) if keyed else reducer(rows)

    def reduce_chunk(chunk: pa.Table) -> pa.Table:
        matrix = np.array(
            [column.to_numpy() for column in chunk.columns[len(by) :]], float
        )
        matrix[np.isinf(matrix)] = np.nan
        if not by:
            return _to_table(reduce_group(matrix.T, {}))
        indexed = chunk.select(range(len(by))).append_column(
            "_row", [np.arange(len(chunk))]
        )
        groups = indexed.group_by(by, use_threads=False).aggregate([("_row", "list")])
        partials = [
            reduce_group(matrix.take(row_indices.values, axis=1).T, keys)
            for row_indices, keys in zip(
                groups["_row_list"], groups.select(by).to_pylist()
            )
        ]
        row_counts = [len(part[output_schema.names[-1]]) for part in partials]
        keys = groups.select(by).take(np.repeat(range(len(partials)), row_counts))
        stats = {
            name: np.concatenate([part[name] for part in partials])
            for name in partials[0]
        }
        return _to_table(dict(zip(by, keys.columns)) | stats)

    def reduce_batches(batches):
        for chunk in iter_chunks(batches):
            yield from reduce_chunk(chunk).cast(arrow_schema).to_batches()

    if not cols:
        return df.sparkSession.createDataFrame([], output_schema)
    cast_exprs = (
        f"double({quote(col)}) AS _number{index}" for index, col in enumerate(cols)
    )
    return df.selectExpr(*by, *cast_exprs).mapInArrow(reduce_batches, output_schema)


def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a partition's record batches into tables of roughly ``CHUNK_BYTES``."""
    for first_batch in batches:
        next_batches = islice(batches, CHUNK_BYTES // max(first_batch.nbytes, 1))
        yield pa.Table.from_batches([first_batch, *next_batches])


def decode_files(
    files: DataFrame,
    payload_cols: Sequence[str],
    decode: Callable[..., Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Expand each file's ``payload_cols`` into rows using ``decode``, keeping the other columns."""
    passthrough_fields = [
        field for field in files.schema if field.name not in payload_cols
    ]
    output_schema = StructType(passthrough_fields + StructType.fromDDL(schema).fields)
    arrow_schema = to_arrow_schema(output_schema)

    def decode_batches(batches):
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            for row in decode(*[file.pop(name) for name in payload_cols]):
                rows.append(file | row)
                buffered_bytes += sum(map(sys.getsizeof, row.values()))
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.mapInArrow(decode_batches, output_schema)


def deduplicate_within_batches(df: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per ``id_col`` within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side step, so it would shuffle every duplicate of a row
    to one task. This reduces its input to about one copy per 10,000 rows.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.take(np.unique(batch[id_col].to_numpy(), return_index=True)[1])

    return df.mapInArrow(deduplicate_batches, df.schema)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently in the caller's job group; return their results."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def once(job: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize ``job`` across threads: the first caller runs it and the rest wait for its result."""
    lock, cached_job = Lock(), cache(job)

    def get_result() -> Result:
        with lock:
            return cached_job()

    return get_result


def _wrap_with_group_keys(
    df: DataFrame, by: Sequence[str], func: Callable[..., Iterable[dict]], schema: str
) -> tuple[Callable[..., pa.Table], StructType]:
    """Wrap ``func`` to add the group keys to its rows and errors; also return the output schema."""
    output_schema = StructType(
        [df.schema[key] for key in by] + StructType.fromDDL(schema).fields
    )
    arrow_schema = to_arrow_schema(output_schema)

    def apply_to_group(*tables: pa.Table) -> pa.Table:
        if not all(map(len, tables)):
            return arrow_schema.empty_table()
        keys = {key: tables[0][key][0].as_py() for key in by}
        try:
            return pa.Table.from_pylist(
                [keys | row for row in func(*tables)], arrow_schema
            )
        except (ArithmeticError, ValueError) as error:
            error.add_note(f"This happened in the group {keys}.")
            raise

    return apply_to_group, output_schema


def _to_table(columns: dict) -> pa.Table:
    matrices = {
        name: list(rows)
        for name, rows in columns.items()
        if getattr(rows, "ndim", 1) == 2
    }
    return pa.table(columns | matrices)

"""Exact Spearman correlations on pairwise-complete rows, with ties given their mid-rank.

Each column pair has its own complete rows, so a value's rank depends on the partner column. Sorting
once per pair would shuffle the table hundreds of times. Instead, rows are packed into chunks, and
only each chunk's distinct values and per-partner counts are range-partitioned. The task for each
range sums the counts and returns the ranks to the chunks. A column can span as many ranges as its
size requires, and a heavily skewed value costs only one entry per chunk.

A rank is stored as the number of smaller values minus the number of larger ones. This equals twice
the mean-centred mid-rank, so it is an integer and needs no further centring.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, monotonically_increasing_id, ntile

from arealens.functions.numeric import finite_sql
from arealens.operators.correlation import pearson_sql
from arealens.operators.reshape import melt_numbered, column_name_sql
from arealens.runtime.lookups import (
    MAX_BROADCAST_BYTES,
    MAX_JOIN_TASKS,
    materialize,
    get_table_size,
)
from arealens.runtime.tasks import iter_chunks

# Target number of a column's values per range, and maximum number of ranks per chunk.
VALUES_PER_RANGE = 250_000
RANKS_PER_CHUNK = 1 << 24

_SAMPLES_PER_RANGE = 32
_RANKS_PER_PRODUCT = 1 << 17
_COUNT_TYPE = np.uint16
_RANGE_KEYS = ("column", "range")
_SUMS_SCHEMA = "i long, j long, n long, xx double, yy double, xy double"


def spearman(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute the Spearman correlation for each pair of ``cols``.

    ``column_a`` precedes ``column_b`` in ``cols``. ``n`` counts the rows that have both values,
    and ``r`` is the correlation of their ranks among just those rows. ``r`` is null if either
    column is constant on those rows.
    """
    spark = df.sparkSession
    value_exprs = (f"{finite_sql(col)} AS _value{i}" for i, col in enumerate(cols))
    numeric_df = df.selectExpr(*value_exprs)
    n_rows, *non_null_counts = numeric_df.agg(
        count(lit(1)), *map(count, numeric_df.columns)
    ).first()
    sums = spark.range(len(cols), numPartitions=1).selectExpr(
        "explode(sequence(0L, id)) AS i",
        "id AS j",
        "0L AS n",
        "0D AS xx",
        "0D AS yy",
        "0D AS xy",
    )
    if n_rows and len(cols) > 1:
        # Partner columns with no missing values all give the same ranks, so reuse the first one.
        partner_indices = [
            non_null_counts.index(n_rows) if n == n_rows else i
            for i, n in enumerate(non_null_counts)
        ]
        range_bounds = spark.sparkContext.broadcast(
            _sample_range_bounds(numeric_df, n_rows)
        )
        rank_type = np.int32 if n_rows < 2**31 else np.int64
        ranker = _PartitionRanker(
            *np.unique(partner_indices, return_inverse=True), range_bounds, rank_type
        )
        sums = sums.union(_rank_sums(numeric_df, ranker))
    totals = (F.sum(name).alias(name) for name in ("n", "xx", "yy", "xy"))
    return (
        sums.where("i < j")
        .groupBy("i", "j")
        .agg(*totals)
        .selectExpr(
            f"{column_name_sql(cols, 'int(i)')} AS column_a",
            f"{column_name_sql(cols, 'int(j)')} AS column_b",
            "n",
            f"{pearson_sql('xy', 'xx', 'yy')} AS r",
        )
    )


def _sample_range_bounds(numeric_df: DataFrame, n_rows: int) -> list[np.ndarray]:
    """Estimate each column's range bounds from a sample. They affect only partition balance."""
    col_indices = range(len(numeric_df.columns))
    n_ranges = min(
        n_rows // VALUES_PER_RANGE + 1, MAX_BROADCAST_BYTES // 8 // len(col_indices)
    )
    if n_ranges < 2:
        return [np.empty(0) for _ in col_indices]
    sample = numeric_df.sample(min(n_ranges * _SAMPLES_PER_RANGE / n_rows, 1.0), seed=0)
    range_bounds = (
        melt_numbered(sample, (), numeric_df.columns)
        .dropna()
        .withColumn(
            "range",
            ntile(n_ranges).over(Window.partitionBy("_column").orderBy("value")),
        )
        .where("range > 1")
        .groupBy("_column", "range")
        .agg(F.min("value").alias("value"))
        .toArrow()
    )
    columns = range_bounds["_column"].to_numpy()
    values = range_bounds["value"].to_numpy()
    return [np.unique(values[columns == i]) for i in col_indices]


def _rank_sums(numeric_df: DataFrame, ranker: _PartitionRanker) -> DataFrame:
    """Compute each chunk's sums of squares and cross-products of ranks for every column pair."""
    chunks = numeric_df.mapInArrow(ranker.pack, "cells binary")
    chunks = materialize(chunks.withColumn("chunk", monotonically_increasing_id()))
    # This work is CPU-bound, so partitions must not be coalesced based on their size in bytes.
    n_partitions = min(max(get_table_size(chunks).rows, 2), MAX_JOIN_TASKS)

    key_schema = "chunk long, column long, range long"
    requests = chunks.mapInArrow(
        ranker.ask, f"{key_schema}, distinct binary, counts binary"
    )
    requests = requests.repartition(n_partitions, *_RANGE_KEYS).groupBy(*_RANGE_KEYS)
    totals = requests.applyInArrow(
        lambda range_requests: ranker.total(range_requests),
        "column long, range long, partner long, n long",
    )
    window = Window.partitionBy("column", "partner")
    rank_offset = (
        2 * F.sum("n").over(window.orderBy("range"))
        - F.col("n")
        - F.sum("n").over(window)
    )
    offsets = (
        totals.withColumn("balance", rank_offset)
        .repartition(n_partitions, *_RANGE_KEYS)
        .groupBy(*_RANGE_KEYS)
    )
    responses = requests.cogroup(offsets).applyInArrow(
        lambda range_requests, range_offsets: ranker.answer(
            range_requests, range_offsets
        ),
        f"{key_schema}, ranks binary",
    )
    sides = chunks.toDF(*chunks.columns), responses
    chunks, responses = (
        side.repartition(n_partitions, "chunk").groupBy("chunk") for side in sides
    )
    return chunks.cogroup(responses).applyInArrow(
        lambda chunk, chunk_responses: ranker.multiply(chunk, chunk_responses),
        _SUMS_SCHEMA,
    )


@dataclass(frozen=True)
class _PartitionRanker:
    """Executor-side steps of the distributed ranking.

    A column paired with column j is ranked over the rows where column ``partners[partner_of[j]]``
    is not missing.
    """

    partners: np.ndarray
    partner_of: np.ndarray
    cuts: Broadcast[list[np.ndarray]]
    rank_type: type

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack rows into chunks: matrices with one row per column and NaN for missing values."""
        max_rows = RANKS_PER_CHUNK // (len(self.partner_of) * len(self.partners))
        max_rows = min(max(max_rows, 1), np.iinfo(_COUNT_TYPE).max)
        for table in iter_chunks(batches):
            matrix = np.array([column.to_numpy() for column in table.columns], float)
            for cells in np.array_split(matrix, -(-len(table) // max_rows), axis=1):
                yield pa.record_batch({"cells": [cells.tobytes()]})

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit a rank request per chunk and range, with distinct values and per-partner counts."""
        for chunk in (row for batch in batches for row in batch.to_pylist()):
            cells = self._cells(chunk["cells"])
            partner_mask = np.ascontiguousarray(
                ~np.isnan(cells[self.partners]).T, _COUNT_TYPE
            )
            for column, values in enumerate(cells):
                order = np.argsort(values)[: np.count_nonzero(~np.isnan(values))]
                distinct, first_indices = np.unique(values[order], return_index=True)
                range_ids = np.searchsorted(self.cuts.value[column], distinct, "right")
                ranges, starts = np.unique(range_ids, return_index=True)
                request = {
                    "chunk": np.full(len(ranges), chunk["chunk"]),
                    "column": np.full(len(ranges), column),
                    "range": ranges,
                    "distinct": _packed(distinct, starts),
                    "counts": _packed(
                        np.add.reduceat(
                            partner_mask[order], first_indices, dtype=partner_mask.dtype
                        ),
                        starts,
                    ),
                }
                yield pa.record_batch(request)

    def total(self, requests: pa.Table) -> pa.Table:
        """Count a range's pairwise-complete values for each partner column."""
        counts = self._by_partner(requests["counts"], _COUNT_TYPE).sum(
            axis=0, dtype=np.int64
        )
        keys = requests.select(_RANGE_KEYS).take(np.zeros_like(counts))
        return keys.append_column("partner", [np.arange(len(counts))]).append_column(
            "n", [counts]
        )

    def answer(self, requests: pa.Table, offsets: pa.Table) -> pa.Table:
        """Compute the global ranks of the requested values in one range.

        ``offsets`` holds, per partner, the number of values below the range minus the number above.
        """
        value_indices = np.unique(
            _unpack_array(requests["distinct"], float), return_inverse=True
        )[1]
        counts = self._by_partner(requests["counts"], _COUNT_TYPE)
        ranks = np.empty((value_indices.max() + 1, len(self.partners)), self.rank_type)
        for partner, offset in zip(
            offsets["partner"].to_numpy(), offsets["balance"].to_numpy()
        ):
            ties = np.bincount(value_indices, counts[:, partner])
            ranks[:, partner] = offset + 2 * ties.cumsum() - ties - ties.sum()
        sizes = (
            pc.binary_length(requests["distinct"]).to_numpy()
            // np.dtype(float).itemsize
        )
        packed_ranks = _packed(ranks[value_indices], sizes.cumsum() - sizes)
        return requests.select(["chunk", *_RANGE_KEYS]).append_column(
            "ranks", packed_ranks
        )

    def multiply(self, chunk: pa.Table, responses: pa.Table) -> pa.Table:
        """Look up a chunk's ranks and sum their squares and cross-products for each column pair."""
        cells = self._cells(chunk["cells"][0].as_py())
        responses = responses.sort_by([(key, "ascending") for key in _RANGE_KEYS])
        rank_lookup = np.pad(
            self._by_partner(responses["ranks"], self.rank_type), [(0, 1), (0, 0)]
        )
        present = ~np.isnan(cells)
        lookup_indices = np.full(cells.shape, -1)
        offset = 0
        for column, values in enumerate(cells):
            distinct, inverse = np.unique(values[present[column]], return_inverse=True)
            lookup_indices[column, present[column]] = offset + inverse
            offset += len(distinct)

        squares, products = np.zeros((2, len(cells), len(cells)))
        for rows in np.array_split(
            lookup_indices.T, lookup_indices.size * len(cells) // _RANKS_PER_PRODUCT + 1
        ):
            # Entry [r, i, j] is the rank of row r in column i among rows where column j is present.
            ranks = rank_lookup[rows][:, :, self.partner_of] * (rows >= 0)[
                :, None, :
            ].astype(float)
            squares += np.einsum("rij,rij->ij", ranks, ranks)
            products += np.einsum("rij,rji->ij", ranks, ranks)
        i, j = np.triu_indices(len(cells), 1)
        n = (present.astype(float) @ present.T.astype(float)).astype(np.int64)
        sums = {"n": n, "xx": squares, "yy": squares.T, "xy": products}
        return pa.table(
            {"i": i, "j": j} | {name: matrix[i, j] for name, matrix in sums.items()}
        )

    def _cells(self, packed: bytes) -> np.ndarray:
        return np.frombuffer(packed).reshape(len(self.partner_of), -1)

    def _by_partner(self, packed: pa.ChunkedArray, kind: type) -> np.ndarray:
        return _unpack_array(packed, kind).reshape(-1, len(self.partners))


def _packed(rows: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Serialize ``rows`` to an Arrow binary array, with one element per segment in ``starts``."""
    offsets = np.append(starts, len(rows)) * rows[:1].nbytes
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(rows.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def _unpack_array(packed: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy()), kind)

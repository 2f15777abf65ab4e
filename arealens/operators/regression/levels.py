"""Per-level means and within-level variation for a factor.

These are sufficient statistics for a model with one dummy per level. Each task demeans its rows by
level and reduces the deviations to a small triangular QR factor. The partial means are then
shuffled by level and merged in the same way. Each level therefore contributes one row per task
regardless of its size, and only the means grow with the number of levels.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arealens.functions.sql import array_sql, literal, quote
from arealens.operators.cleaning import complete_cases
from arealens.operators.regression.design import Absorbed
from arealens.operators.regression.moments import CellMoments
from arealens.runtime.lookups import join_summary, materialize
from arealens.runtime.tasks import iter_chunks


@dataclass(frozen=True)
class LevelMoments:
    """Per-level moments. ``table`` has ``by``, the ``factor`` columns, ``_n`` and :attr:`values`.

    Each level has one row with its count and means. Rows with ``_n = 0`` are a compressed form of
    the deviations from those means, with the same cross-product matrix.
    """

    table: DataFrame
    variables: tuple[str, ...]
    factor: Absorbed
    by: tuple[str, ...]

    @property
    def values(self) -> list[str]:
        """The names of the columns that hold the ``variables``."""
        return [f"_value{i}" for i in range(len(self.variables))]

    def effects(self, models_df: DataFrame) -> DataFrame:
        """Expand each row of ``models_df`` to one row per dummy, adding ``term``, ``_coef`` and
        ``_std_err``.

        Each effect is computed from only its level's means and the model's small ``recovery``
        struct.
        """

        def dot_sql(weights: str) -> str:
            return f"aggregate(zip_with({weights}, _offsets, (w, x) -> w * x), 0D, (s, x) -> s + x)"

        def squared_norm_sql(matrix: str) -> str:
            return f"aggregate(recovery.{matrix}, 0D, (total, row) -> total + pow({dot_sql('row')}, 2))"

        offsets = (
            f"{value} - recovery.baseline[{i}]" for i, value in enumerate(self.values)
        )
        level_sql = ", ".join(f"string({quote(col)})" for col in self.factor.columns)
        variance_sql = f"{squared_norm_sql('noise')} + (1 - 2 * {squared_norm_sql('overlap')}) / _n"
        return (
            join_summary(self.table.where("_n > 0"), models_df, self.by)
            .where(f"{self.factor.key_sql} != baseline_level")
            .selectExpr("*", f"{array_sql(['1D', *offsets])} AS _offsets")
            .selectExpr(
                *map(quote, [*models_df.columns, *self.factor.columns]),
                f"concat({literal(self.factor.label + '=')}, concat_ws(':', {level_sql})) AS term",
                f"{dot_sql('recovery.weights')} AS _coef",
                f"sqrt(try_divide(rss, n - design_rank) * greatest({variance_sql}, 0)) AS _std_err",
            )
        )


def level_moments(
    df: DataFrame, variables: Sequence[str], factor: Absorbed, by: Sequence[str] = ()
) -> LevelMoments:
    """Compute per-level moments in one scan, dropping rows with a missing level or variable."""
    value_exprs = (
        f"double({quote(name)}) AS _value{i}" for i, name in enumerate(variables)
    )
    valid_df = complete_cases(df, [*variables, *factor.columns])
    valid_df = valid_df.selectExpr(
        *map(quote, [*by, *factor.columns]), "1L AS _n", *value_exprs
    )
    return _build_level_moments(
        _merge_within_partitions(valid_df, by), variables, factor, by
    )


def level_moments_of_cells(
    cells: CellMoments, factor: Absorbed, by: Sequence[str] = ()
) -> LevelMoments:
    """Compute :func:`level_moments` from cells whose keys include ``by`` and the factor columns."""
    n_vars = len(cells.variables)
    partials_df = (
        complete_cases(cells.table, factor.columns)
        .selectExpr(
            "*", "_mean || _factor AS _rows", f"explode(sequence(0, {n_vars})) AS _row"
        )
        .selectExpr(
            *map(quote, [*by, *factor.columns]),
            "IF(_row = 0, _n, 0) AS _n",
            *(f"_rows[_row * {n_vars} + {i}] AS _value{i}" for i in range(n_vars)),
        )
    )
    return _build_level_moments(partials_df, cells.variables, factor, by)


def _build_level_moments(
    partials_df: DataFrame,
    variables: Sequence[str],
    factor: Absorbed,
    by: Sequence[str],
) -> LevelMoments:
    keys = list(map(quote, [*by, *factor.columns]))
    table = materialize(
        _merge_within_partitions(
            partials_df.repartition(*keys).sortWithinPartitions(*keys), by
        )
    )
    return LevelMoments(table, tuple(variables), factor, tuple(by))


def _merge_within_partitions(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.mapInArrow(partial(_merge_level_batches, len(by)), df.schema)


def _merge_level_batches(
    n_by: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge levels chunk by chunk, carrying over the last level because it may span chunks."""
    carryover = []
    for chunk in iter_chunks(batches):
        merged = _merge_levels(n_by, pa.concat_tables([*carryover, chunk]))
        carryover = [merged[-1:]]
        yield from merged[:-1].to_batches()
    for last_row in carryover:
        yield from last_row.to_batches()


def _merge_levels(n_by: int, chunk: pa.Table) -> pa.Table:
    """Return each group's triangular factor of deviations, then the levels in first-seen order."""
    n_keys = chunk.column_names.index("_n")
    keys = chunk.select(range(n_keys))
    counts = chunk["_n"].to_numpy()
    values = np.column_stack(
        [column.to_numpy() for column in chunk.columns[n_keys + 1 :]]
    )

    mean_rows = np.flatnonzero(counts)
    first_rows, level_ids = np.unique(
        mean_rows[_first_occurrence_indices(keys, mean_rows)], return_inverse=True
    )
    # Subtract each level's first row so that values constant within a level give exactly 0.
    offsets = values[mean_rows] - values[first_rows][level_ids]
    weights = counts[mean_rows, None]
    sums = np.zeros((len(first_rows), values.shape[1] + 1))
    for i, column in enumerate([weights[:, 0], *(weights * offsets).T]):
        sums[:, i] = np.bincount(level_ids, column)
    mean_offsets = sums[:, 1:] / sums[:, :1]
    parts = [(first_rows, sums[:, 0], values[first_rows] + mean_offsets)]

    values[mean_rows] = np.sqrt(weights) * (offsets - mean_offsets[level_ids])
    group_ids = _first_occurrence_indices(
        keys.select(range(n_by)), np.arange(len(chunk))
    )
    order = np.argsort(group_ids, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(group_ids[order])) + 1):
        r_factor = np.linalg.qr(values[rows], mode="r")
        parts.append((rows[: len(r_factor)], np.zeros(len(r_factor)), r_factor))
    rows, sizes, values = map(np.concatenate, zip(*reversed(parts)))
    columns = [*keys.take(rows).columns, sizes.astype(np.int64), *values.T]
    return pa.table(columns, schema=chunk.schema)


def _first_occurrence_indices(keys: pa.Table, rows: np.ndarray) -> np.ndarray:
    """For each of ``rows``, return the index within ``rows`` of the first with the same keys."""
    first_indices = np.zeros(len(rows), np.int64)
    for column in keys.columns:
        codes = (
            column.take(rows)
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy()
        )
        distinct = np.unique_all(first_indices * len(rows) + codes)
        first_indices = distinct.indices[distinct.inverse_indices]
    return first_indices

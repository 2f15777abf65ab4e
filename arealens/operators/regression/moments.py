"""Least squares from means and triangular factors.

Each task reduces its rows to the R factor of a QR decomposition, and factors are merged by stacking
them and decomposing again. Unlike a covariance-based approach, this never squares a value, which
limits the precision lost to extreme outliers. The size of the solver's input depends only on the
number of model terms, not on the row count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from arealens.functions.sql import array_sql, quote
from arealens.operators.cleaning import complete_numeric_cases, is_complete_sql
from arealens.runtime.expressions import with_pushdown_barrier
from arealens.runtime.lookups import materialize, get_table_size
from arealens.runtime.tasks import reduce_chunks, apply_to_groups

# Relative thresholds below which a deviation, or a singular value or residual, is rounding error.
CONSTANT_TOLERANCE = 1e-13
RANK_TOLERANCE = 1e-11
# Tasks merged per tree-aggregation step when there are too many factors for a single task.
MERGE_FAN_IN = 64

_PARTIAL_SCHEMA = "_n bigint, _mean array<double>, _factor array<double>"


@dataclass(frozen=True)
class CellMoments:
    """Partial moments of ``variables`` per cell (key combination), stored as rows of ``table``.

    Any model of these variables can be fitted on any union of cells without another scan. If some
    variables are ``optional``, the ``complete`` key flags the rows that have all of them.
    """

    table: DataFrame
    variables: tuple[str, ...]
    optional: tuple[str, ...] = ()

    def places(self, names: Sequence[str]) -> list[int]:
        """Return the indices of the named variables in the moments."""
        return [self.variables.index(name) for name in names]

    def complete(self) -> CellMoments:
        """Return the cells in which all optional variables are present."""
        return CellMoments(self.table.where("complete"), self.variables)

    def pairs(self, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
        """Return per-cell pairwise moments of ``cols`` for ``correlation.merge_pair_moments``."""
        n_vars = len(self.variables)
        indices = array_sql(map(str, self.places(cols)))
        is_optional = array_sql(str(name in self.optional) for name in cols)
        is_valid = (
            f"complete OR NOT ({is_optional}[i] OR {is_optional}[j])"
            if self.optional
            else "true"
        )
        entries = {axis: f"_factor[k * {n_vars} + {axis}_at]" for axis in "xy"}
        products = (
            f"aggregate(sequence(0, {n_vars - 1}), 0D, (total, k) -> "
            f"total + sign(n) * {entries[a]} * {entries[b]}) AS {a}{b}"
            for a, b in ("xx", "yy", "xy")
        )
        return (
            self.table.selectExpr("*", f"posexplode({indices}) AS (j, y_at)")
            .selectExpr("*", f"posexplode(slice({indices}, 1, j + 1)) AS (i, x_at)")
            .selectExpr("*", f"IF({is_valid}, _n, 0) AS n")
            .selectExpr(
                *by, "i", "j", "n", "_mean[x_at] AS x", "_mean[y_at] AS y", *products
            )
        )


def cell_moments(
    df: DataFrame,
    variables: Sequence[str],
    keys: Sequence[str],
    optional: Sequence[str] = (),
) -> CellMoments:
    """Compute per-cell moments of rows complete in ``variables``, in one scan without a shuffle.

    Rows missing only ``optional`` variables go into separate cells, with those variables set to 0.
    """
    if optional:
        zero_filled = {
            name: expr(f"IF(complete, {quote(name)}, 0)") for name in optional
        }
        df = df.withColumn("complete", expr(f"{is_complete_sql(df, optional)} IS TRUE"))
        df = with_pushdown_barrier(df, "complete").withColumns(zero_filled)
        keys = [*keys, "complete"]
    complete_df = complete_numeric_cases(df, variables, keys)
    partials_df = reduce_chunks(
        complete_df, list(keys), variables, _compute_partial_moments, _PARTIAL_SCHEMA
    )
    partials_df = materialize(partials_df.withColumn("_task", spark_partition_id()))
    while not get_table_size(partials_df).fits_broadcast and partials_df.where(
        "_task > 0"
    ).take(1):
        regrouped_df = partials_df.withColumn(
            "_task", expr(f"int(_task div {MERGE_FAN_IN})")
        )
        partials_df = materialize(
            apply_to_groups(
                regrouped_df, [*keys, "_task"], _merge_partial_moments, _PARTIAL_SCHEMA
            )
        )
    return CellMoments(partials_df, tuple(variables), tuple(optional))


@dataclass(frozen=True)
class Moments:
    """Row count, means, and a ``factor`` F such that F'F is the centred cross-product matrix."""

    n: int
    mean: np.ndarray
    factor: np.ndarray

    def select(self, indices: Sequence[int]) -> Moments:
        """Return the moments of the variables at ``indices``, in the given order."""
        return Moments(self.n, self.mean[indices], self.factor[:, indices])

    def transform(self, matrix: np.ndarray, offset: np.ndarray) -> Moments:
        """Return the moments of the affine transform ``matrix @ x + offset``."""
        return Moments(self.n, matrix @ self.mean + offset, self.factor @ matrix.T)

    def about_zero(self) -> Moments:
        """Return uncentred moments for fitting without an intercept."""
        uncentred_factor = np.vstack([self.factor, self.n**0.5 * self.mean])
        return Moments(self.n, np.zeros_like(self.mean), uncentred_factor)

    def noise(self) -> np.ndarray:
        """Return the threshold below which each variable's spread is treated as rounding error."""
        return CONSTANT_TOLERANCE * np.abs(self.mean) * self.n**0.5

    def spread(self) -> np.ndarray:
        """Return the Euclidean norm of each centred variable, or exactly 0 for a constant."""
        norms = lengths(self.factor)
        return np.where(norms > self.noise(), norms, 0)


def lengths(matrix: np.ndarray) -> np.ndarray:
    """Compute the Euclidean norm of each column without intermediate overflow or underflow."""
    return np.hypot.reduce(matrix, axis=0, initial=0)


def pool_moments_by_cell(
    rows: pa.Table, keys: Sequence[str] = ()
) -> dict[tuple, Moments]:
    """Pool the partial moments from :func:`cell_moments`, grouped by ``keys``."""
    means, factors = (
        rows[name].combine_chunks().flatten().to_numpy()
        for name in ("_mean", "_factor")
    )
    means = means.reshape(len(rows), -1)
    factors = factors.reshape(len(rows), -1, means.shape[1])
    records = rows.select([*keys, "_n"]).to_pylist()
    partials_by_key = defaultdict(list)
    # Sort so that floating-point results do not depend on the arrival order of the partials.
    for i in np.lexsort(means.T):
        *key, n = records[i].values()
        partials_by_key[tuple(key)].append(Moments(n, means[i], factors[i]))
    return {key: pool_moments(partials) for key, partials in partials_by_key.items()}


def pool_moments(partials: Sequence[Moments]) -> Moments:
    """Combine the moments of disjoint sets of rows into the moments of their union."""
    if len(partials) == 1:
        return partials[0]
    counts = np.array([part.n for part in partials])
    offsets = np.array([part.mean for part in partials]) - partials[0].mean
    mean_offset = counts / counts.sum() @ offsets
    between_factor = np.sqrt(counts)[:, None] * (offsets - mean_offset)
    stacked = np.vstack([between_factor, *(part.factor for part in partials)])
    return Moments(
        int(counts.sum()), partials[0].mean + mean_offset, triangular_factor(stacked)
    )


@dataclass(frozen=True)
class LeastSquaresFit:
    """A least-squares solution for a design matrix X whose first column is the intercept.

    ``root @ root.T`` is the pseudo-inverse of X'X. ``influence`` maps ``(1, x - mean)`` to the
    weight of the row's response in each coefficient.
    """

    coef: np.ndarray
    root: np.ndarray
    influence: np.ndarray
    rss: float
    ess: float

    @property
    def rank(self) -> int:
        """The rank of the design matrix, including the intercept."""
        return self.root.shape[1]


@dataclass(frozen=True)
class Decomposition:
    """Decomposition of a centred design matrix X.

    ``X @ root`` has orthonormal columns and ``X @ redundant`` is 0. ``explained`` holds the
    coordinates of the response projected onto those orthonormal columns.
    """

    root: np.ndarray
    redundant: np.ndarray
    explained: np.ndarray
    rss: float
    ess: float


def decompose(moments: Moments) -> Decomposition:
    """Decompose the response (the last variable) into explained and residual components.

    The rank comes from the singular values of the centred design with unit-norm columns, so it is
    scale-invariant. Raises OverflowError if the sums exceed the range of a double.
    """
    norms = moments.spread()
    if not (
        np.isfinite(moments.factor).all() and norms[-1] < np.finfo(float).max ** 0.5
    ):
        raise OverflowError("The values are too large for a least-squares fit.")
    n_predictors = len(norms) - 1
    nonconstant = np.flatnonzero(norms[:-1])
    scale = norms[nonconstant]
    basis, singular_values, right_vectors = np.linalg.svd(
        moments.factor[:, nonconstant] / scale
    )
    directions = np.zeros((n_predictors, len(nonconstant)))
    directions[nonconstant] = right_vectors.T / scale[:, None]
    singular_values = np.pad(
        singular_values, (0, len(nonconstant) - len(singular_values))
    )
    noise_floor = moments.noise()[:-1] @ np.abs(directions)
    rank_mask = singular_values > np.maximum(
        RANK_TOLERANCE * singular_values.max(initial=0), noise_floor
    )
    basis = basis[:, np.flatnonzero(rank_mask)]

    response = moments.factor[:, -1] * (norms[-1] > 0)
    explained = basis.T @ response
    rounding_tolerance = max(RANK_TOLERANCE * norms[-1], moments.noise()[-1])
    rss, ess = (
        float(norm**2) * (norm > rounding_tolerance)
        for norm in map(lengths, (response - basis @ explained, explained))
    )
    constants = np.eye(n_predictors)[:, (norms[:-1] == 0) & (moments.mean[:-1] != 0)]
    null_space = np.hstack([directions[:, ~rank_mask], constants])
    return Decomposition(
        directions[:, rank_mask] / singular_values[rank_mask],
        null_space,
        explained,
        rss,
        ess,
    )


def least_squares(moments: Moments) -> LeastSquaresFit:
    """Regress the last variable on an intercept and the remaining variables.

    If the design is collinear, its null space is projected out in the original units, which gives
    the minimum-norm solution.
    """
    decomposition = decompose(moments)
    mean = moments.mean[:-1]
    # Columns of (1, x - mean) @ whitening are orthonormal over the rows.
    whitening = np.pad(decomposition.root, (1, 0))
    whitening[0, 0] = moments.n**-0.5

    root = whitening.copy()
    root[0] -= mean @ whitening[1:]
    if decomposition.redundant.size:
        nonzero_terms = np.flatnonzero(np.r_[1, moments.spread()[:-1] + np.abs(mean)])
        null_space = np.linalg.qr(
            np.vstack([-mean @ decomposition.redundant, decomposition.redundant])[
                nonzero_terms
            ]
        )[0]
        root[nonzero_terms] -= null_space @ (null_space.T @ root[nonzero_terms])
    coef = root @ np.r_[moments.n**0.5 * moments.mean[-1], decomposition.explained]
    return LeastSquaresFit(
        coef, root, root @ whitening.T, decomposition.rss, decomposition.ess
    )


def triangular_factor(matrix: np.ndarray) -> np.ndarray:
    """Return the square upper-triangular factor R of a matrix M, such that R'R = M'M."""
    r_factor = np.zeros((matrix.shape[1], matrix.shape[1]))
    r_factor[: len(matrix)] = np.linalg.qr(matrix, mode="r")
    return r_factor


def _compute_partial_moments(values: np.ndarray) -> dict[str, np.ndarray]:
    offsets = values - values[0]
    mean_offset = offsets.mean(axis=0)
    return {
        "_n": np.array([len(values)]),
        "_mean": (values[0] + mean_offset)[None],
        "_factor": triangular_factor(offsets - mean_offset).reshape(1, -1),
    }


def _merge_partial_moments(rows: pa.Table) -> Iterator[dict]:
    moments = pool_moments_by_cell(rows)[()]
    yield {"_n": moments.n, "_mean": moments.mean, "_factor": moments.factor.ravel()}

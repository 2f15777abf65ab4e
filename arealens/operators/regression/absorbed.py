"""Least squares with absorbed fixed effects for a high-cardinality factor.

Slopes are estimated from the within-level variation (Frisch and Waugh, 1933). The dummy block of
X'X is diagonal, so eliminating it leaves a few sums over the level means whose size depends only on
the number of slopes. These yield the same results as the full dummy-encoded design: the
minimum-norm solution, all standard errors and the condition number. No task holds all the levels
in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from arealens.functions.sql import array_sql
from arealens.operators.regression.design import INTERCEPT, Absorbed, Design
from arealens.operators.regression.levels import LevelMoments, level_moments
from arealens.operators.regression.linear import LinearModel
from arealens.operators.regression.moments import (
    Moments,
    cell_moments,
    decompose,
    lengths,
    pool_moments_by_cell,
    triangular_factor,
)
from arealens.runtime.lookups import materialize
from arealens.runtime.tasks import apply_to_groups

# Relative tolerance for treating level sizes as equal. Affects only the condition number.
SIZE_RESOLUTION = 0.005

# Each sum over the level means is keyed by one of these sentinels or by its levels' size class.
_WITHIN = -1
_UNWEIGHTED = -2
_BY_INVERSE_SIZE = -3
_SIZE_CLASS = f"int(ln(_n) / {SIZE_RESOLUTION}D)"
_BISECTION_STEPS = 64
_MODEL_SCHEMA = """
    model string, n bigint, n_levels bigint, design_rank bigint, terms array<string>,
    coef array<double>, std_err array<double>, rss double, ess double, within_ess double,
    condition_number double,
    recovery struct<
        baseline array<double>, weights array<double>,
        noise array<array<double>>, overlap array<array<double>>
    >
"""


def fixed_effects(
    df: DataFrame,
    y: str,
    terms: Sequence[str],
    factor: Absorbed,
    by: Sequence[str] = (),
) -> LinearModel:
    """Regress ``y`` on an intercept, ``terms`` and the ``factor`` dummies, using complete cases.

    The result works with ``coef_table``, ``fit_metrics``, ``predict`` and ``residual_tests`` like
    any other model. Its ``table`` lists only the intercept and the slopes, and adds ``n_levels``
    and ``within_ess``, the sum of squares that the slopes explain beyond the dummies.
    """
    moments = level_moments(df, [*terms, y], factor, by)
    return replace(fit_absorbed(moments, y, {"ols": terms}), variants=())


def fit_absorbed(
    moments: LevelMoments, y: str, designs: Mapping[str, Sequence[str]]
) -> LinearModel:
    """Fit :func:`fixed_effects` for several designs on the same rows, keyed by ``model``."""
    by, value_cols = moments.by, moments.values
    weights_sql = f"""IF(_n = 0, map({_WITHIN}, 1D),
        map({_UNWEIGHTED}, 1D, {_BY_INVERSE_SIZE}, 1 / sqrt(_n), {_SIZE_CLASS}, sqrt(_n)))"""
    weighted_df = moments.table.selectExpr(
        "*", f"explode({weights_sql}) AS (_sum, _weight)"
    ).selectExpr(
        *by,
        "_sum",
        "_weight * sign(_n) AS _one",
        *(f"_weight * {x} AS {x}" for x in value_cols),
    )
    sums_df = cell_moments(weighted_df, ["_one", *value_cols], [*by, "_sum"]).table
    baseline_sql = f"""min(named_struct('level', {moments.factor.key_sql}, 'n', _n,
        'size_class', {_SIZE_CLASS}, 'means', {array_sql(["1D", *value_cols])})) AS _baseline"""
    totals = moments.table.where("_n > 0").groupBy(*by)
    totals = totals.agg(F.sum("_n").alias("_rows"), expr(baseline_sql))

    level_type = totals.schema["_baseline"].dataType["level"].dataType
    solve = partial(_fit_designs, designs, y, moments.variables)
    stats_df = sums_df.unionByName(totals, allowMissingColumns=True)
    models_df = apply_to_groups(
        stats_df,
        by,
        solve,
        f"{_MODEL_SCHEMA}, baseline_level {level_type.simpleString()}",
    )
    full_design = Design.covering([Design.of(terms) for terms in designs.values()])
    return LinearModel(
        materialize(models_df), y, full_design, by, ("model",), absorbed=moments
    )


class _SufficientStats:
    """Matrix factors F for one group's levels, where F'F sums cross-products of (1, variables).

    ``unweighted`` and ``by_inverse_size`` sum over the level means, centered on the baseline means.
    """

    def __init__(self, rows: pa.Table):
        (totals,) = rows.filter(rows["_sum"].is_null()).to_pylist()
        cells = pool_moments_by_cell(rows.filter(rows["_sum"].is_valid()), ["_sum"])
        self.n = totals["_rows"]
        self.n_levels = cells[_UNWEIGHTED,].n
        baseline = totals["_baseline"]
        self.baseline = np.array(baseline["means"])
        self.baseline_n = baseline["n"]
        self.baseline_level = baseline["level"]
        self.baseline_class = baseline["size_class"]

        self.classes = {key: cell.about_zero() for (key,), cell in cells.items()}
        self.within, self.unweighted, self.by_inverse_size = (
            self.classes.pop(key).factor
            for key in (_WITHIN, _UNWEIGHTED, _BY_INVERSE_SIZE)
        )
        for factor in (self.unweighted, self.by_inverse_size):
            factor[:, 1:] -= np.outer(factor[:, 0], self.baseline[1:])
        self.between = triangular_factor(
            np.vstack([cell.factor for cell in self.classes.values()])
        )
        self.magnitude = lengths(np.vstack([self.within, self.between])) / self.n**0.5


def _fit_designs(
    designs: Mapping[str, Sequence[str]],
    y: str,
    variables: Sequence[str],
    rows: pa.Table,
) -> Iterator[dict]:
    if len(rows) == 1:
        return
    stats = _SufficientStats(rows)
    for name, terms in designs.items():
        *x, response = (variables.index(variable) + 1 for variable in (*terms, y))
        yield {
            "model": name,
            "terms": [INTERCEPT, *terms],
            **_solve(stats, x, response),
        }


def _solve(stats: _SufficientStats, x: list[int], y: int) -> dict:
    within = Moments(stats.n, stats.magnitude, stats.within).select([*x, y])
    fit = decompose(within)
    slopes = fit.root @ fit.explained
    cov_root = fit.root

    # Slopes collinear with the dummies are not identified. `jacobian` maps slope changes to changes
    # in all coefficients; projecting out the null-space directions gives the minimum-norm solution.
    levels = np.vstack([stats.baseline, stats.unweighted])
    jacobian = np.vstack([np.eye(len(x)), -levels[:, x]])
    null_basis, scale = np.linalg.qr(jacobian @ fit.redundant)
    overlap = fit.redundant @ np.linalg.inv(scale)
    slopes = slopes - overlap @ (
        null_basis.T @ (np.r_[np.zeros(len(x)), levels[:, y]] + jacobian @ slopes)
    )
    cov_root = cov_root - overlap @ (null_basis.T @ (jacobian @ cov_root))

    # Propagate independent unit-variance errors to the slopes from three sources: the baseline
    # mean, within-level variation and the other level means. Row 0 holds the baseline's own error.
    baseline_influence = (
        stats.baseline[x] - stats.unweighted[:, 0] @ stats.unweighted[:, x]
    )
    mean_loadings = np.vstack(
        [baseline_influence / stats.baseline_n**0.5, stats.by_inverse_size[:, x]]
    )
    mean_loadings = overlap @ (mean_loadings @ overlap).T
    loadings = np.zeros(
        (len(stats.baseline), cov_root.shape[1] + mean_loadings.shape[1])
    )
    loadings[0, 0] = stats.baseline_n**-0.5
    loadings[x] = np.hstack([mean_loadings[:, :1], cov_root, mean_loadings[:, 1:]])
    unscaled_se = lengths(
        np.vstack([loadings[0] - stats.baseline[x] @ loadings[x], loadings[x]]).T
    )

    weights = np.zeros(len(loadings))
    padded_overlap = np.zeros((overlap.shape[1], len(loadings)))
    weights[y], weights[x], padded_overlap[:, x] = 1, -slopes, overlap.T
    rank = stats.n_levels + cov_root.shape[1]
    dof = stats.n - rank
    between_norm = lengths(stats.between[1:, y])
    return {
        "n": stats.n,
        "n_levels": stats.n_levels,
        "baseline_level": stats.baseline_level,
        "design_rank": rank,
        "coef": np.r_[weights @ stats.baseline, slopes],
        "std_err": (
            unscaled_se * np.sqrt(fit.rss / dof)
            if dof > 0
            else [None] * len(unscaled_se)
        ),
        "rss": fit.rss if dof > 0 else 0.0,
        "ess": fit.ess + between_norm**2 * (between_norm > within.noise()[-1]),
        "within_ess": fit.ess,
        "condition_number": (
            _condition_number(stats, [0, *x]) if cov_root.shape[1] == len(x) else None
        ),
        "recovery": {
            "baseline": stats.baseline[1:],
            "weights": weights,
            "noise": triangular_factor(loadings.T).tolist(),
            "overlap": padded_overlap.tolist(),
        },
    }


def _condition_number(stats: _SufficientStats, columns: list[int]) -> float:
    """Return the ratio of the extreme singular values of the full design, including dummies.

    The extreme eigenvalues of X'X lie outside the range of the level sizes. A value outside that
    range is an eigenvalue if and only if it makes the Schur complement of the dummy block
    singular, so both can be found by bisection.
    """
    baseline = stats.baseline_n**0.5 * stats.baseline[None, columns]
    dense = triangular_factor(np.vstack([stats.within[:, columns], baseline]))
    blocks = []
    for size_class, levels in stats.classes.items():
        has_baseline = size_class == stats.baseline_class
        if levels.n > has_baseline:
            size = (
                lengths(levels.factor[:, 0]) ** 2 - has_baseline * stats.baseline_n
            ) / (levels.n - has_baseline)
            blocks += [(row, 1, size) for row in levels.factor[:, columns]]
            blocks += [(baseline[0], -1, size)] * has_baseline
    if not blocks:
        return np.linalg.norm(dense, 2) * np.linalg.norm(np.linalg.inv(dense), 2)
    (rows, signs, sizes), inverse = map(np.array, zip(*blocks)), np.linalg.inv(dense)
    whitened = rows @ inverse

    def is_below_min_eigenvalue(value: float) -> bool:
        total = inverse.T @ inverse + (whitened.T * signs / (sizes - value)) @ whitened
        return value * np.linalg.eigvalsh(total)[-1] < 1

    def is_below_max_eigenvalue(value: float) -> bool:
        total = dense.T @ dense + (rows.T * signs / (1 - sizes / value)) @ rows
        return value < np.linalg.eigvalsh(total)[-1]

    min_eigenvalue = _bisect(is_below_min_eigenvalue, 1e-300, sizes.min() * (1 - 1e-12))
    return (
        _bisect(is_below_max_eigenvalue, sizes.max() * (1 + 1e-12), 1e300)
        / min_eigenvalue
    ) ** 0.5


def _bisect(is_below: Callable[[float], bool], low: float, high: float) -> float:
    for _ in range(_BISECTION_STEPS):
        middle = low**0.5 * high**0.5
        low, high = (middle, high) if is_below(middle) else (low, middle)
    return low

"""Quantile regression (Koenker and Bassett, 1978) with a bound on each fit's optimality gap.

Uses the aggregate and iterative disaggregate method of Park and Klabjan (2016). Each pass computes
the exact loss of the current fit and averages the rows into a few thousand cells, with finer bins
near the fitted line. The loss is convex, so the optimal loss on the cell averages is a lower bound
on the true optimum. That solution becomes the next candidate, until the loss meets the bound.
All groups and quantiles share each pass, and three passes are usually enough.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from arealens.functions.distributions import probit_sql, t_two_sided_p_value
from arealens.functions.sql import array_sql, quote
from arealens.operators.cleaning import complete_numeric_cases
from arealens.operators.regression.linear import (
    LinearModel,
    linear_predictor_sql,
    ols,
    unpack_array_sql,
    with_influence,
)
from arealens.operators.summaries import quartiles
from arealens.runtime.iteration import iterate_until_converged
from arealens.runtime.lookups import join_summary, materialize
from arealens.runtime.tasks import apply_to_groups

# Bins per asinh unit for the residual, and for the z-scored predictor of a single-predictor model.
RESIDUAL_RESOLUTION = 8
PREDICTOR_RESOLUTION = 4

_STATE_SCHEMA = """
    n bigint, means array<double>, sds array<double>, trial array<double>, band double,
    coef array<double>, loss double, lower_bound double, converged boolean
"""


@dataclass(frozen=True)
class QuantileModel:
    """Fitted quantile regressions, stored as one row of ``table`` per group and ``tau``.

    Each row holds ``n``, ``coef`` (intercept first), the ``loss`` of the fit, a ``lower_bound`` on
    the optimal loss, and ``converged``, which is always true.
    """

    table: DataFrame
    least_squares: LinearModel
    taus: tuple[float, ...]


def quantile_regression(
    df: DataFrame,
    y: str,
    terms: Sequence[str],
    taus: Sequence[float] = (0.25, 0.5, 0.75),
    by: Sequence[str] = (),
    start: LinearModel | None = None,
    tolerance: float = 5e-5,
    max_passes: int = 60,
) -> QuantileModel:
    """Fit each quantile ``tau`` for each group whose design has full rank.

    Raises ConvergenceError if the loss does not come within relative ``tolerance`` of the optimum.
    ``start`` is an optional precomputed least-squares fit of the same model.
    """
    if not all(0 < tau < 1 for tau in taus):
        raise ValueError("Quantiles lie strictly between 0 and 1.")
    complete_df = complete_numeric_cases(df, [*terms, y], by)
    start = (start or ols(complete_df, y, terms, by)).where("design_rank = size(terms)")
    keys = [*by, "tau"]
    state_df = start.table.selectExpr(
        *by,
        f"explode({array_sql(f'{tau}D' for tau in taus)}) AS tau",
        "n",
        "means",
        "sds",
        "coef AS trial",
        "sqrt(IF(rss > 0, rss, 1e-12 * ess + 1e-300) / n) / 20 AS band",
        "coef",
        "double('inf') AS loss",
        "0D AS lower_bound",
    )

    def run_iteration(state_df: DataFrame, _: int) -> DataFrame:
        state_df = materialize(
            state_df.selectExpr("*", *unpack_array_sql("trial", len(terms) + 1))
        )
        cells_df = join_summary(
            _cells(join_summary(complete_df, state_df, by), y, terms, keys),
            state_df,
            keys,
        )
        return apply_to_groups(
            cells_df, keys, partial(_refine_fit, tolerance), _STATE_SCHEMA, heavy=True
        )

    models_df = iterate_until_converged(run_iteration, state_df, keys, max_passes)
    models_df = models_df.select(*keys, "n", "coef", "loss", "lower_bound", "converged")
    return QuantileModel(models_df, start, tuple(taus))


def with_quantile_residuals(df: DataFrame, model: QuantileModel) -> DataFrame:
    """Add a ``residual<i>`` column for each ``model.taus[i]``; null for groups without a fit."""
    ols_model = model.least_squares
    tau_indices = range(len(model.taus))
    coef_exprs = (
        expr(f"max(IF(tau = {model.taus[i]}D, coef, NULL)) AS _line{i}")
        for i in tau_indices
    )
    joined_df = join_summary(
        df, model.table.groupBy(*ols_model.by).agg(*coef_exprs), ols_model.by, "left"
    )
    terms = ["1", *map(quote, ols_model.design.numeric)]
    fitted = (
        " + ".join(f"_line{i}[{j}] * {x}" for j, x in enumerate(terms))
        for i in tau_indices
    )
    residuals = (
        f"{quote(ols_model.response)} - ({x}) AS residual{i}"
        for i, x in enumerate(fitted)
    )
    return joined_df.selectExpr(*map(quote, df.columns), *residuals)


def quantile_significance(
    df: DataFrame,
    model: QuantileModel,
    alpha: float = 0.05,
    known: DataFrame | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return ``coef``, ``std_err``, ``t_stat`` and ``p_value`` per group, ``tau`` and ``term``.

    Standard errors are sandwich estimates. The residual density at 0 is estimated with an
    Epanechnikov kernel and the Hall and Sheather (1988) bandwidth, which is undefined for very
    small groups. ``known`` optionally supplies precomputed ``summaries.quartiles`` of the
    :func:`with_quantile_residuals` columns. ``also`` lists extra aggregates over
    ``with_influence`` output to compute in the same scan.
    """
    ols_model = model.least_squares
    terms = ols_model.design.numeric
    keys = [*ols_model.by, "tau"]
    fits_df = materialize(
        model.table.selectExpr(
            *keys, "coef AS line", *unpack_array_sql("coef", len(terms) + 1)
        )
    )
    if known is None:
        residual_cols = [f"residual{i}" for i in range(len(model.taus))]
        known = quartiles(
            with_quantile_residuals(df, model), residual_cols, ols_model.by
        )
    quartiles_df = known.selectExpr(
        "*", f"{array_sql(f'{tau}D' for tau in model.taus)}[_column] AS tau"
    )
    group_stats_df = ols_model.table.selectExpr(
        *ols_model.by, "n", "terms", "sqrt((rss + ess) / n) AS response_sd"
    )
    bandwidths_df = _bandwidths(
        join_summary(quartiles_df, group_stats_df, ols_model.by), alpha
    )
    fits_df = materialize(
        join_summary(
            bandwidths_df.select(*keys, "n", "terms", "bandwidth"), fits_df, keys
        )
    )

    # Some rows lie exactly on the fit, so use a tolerance to keep rounding from setting their sign.
    quantile_weight = "IF(error > 1e-6 * bandwidth, tau, 1 - tau)"
    kernel = "0.75D * greatest(1 - pow(error / bandwidth, 2), 0) / bandwidth"
    weight_norms = array_sql(
        f"sqrt(sum(pow(weight{j} * {quantile_weight}, 2)))"
        for j in range(len(terms) + 1)
    )
    sandwich_df = (
        join_summary(with_influence(df, ols_model), fits_df, ols_model.by)
        .selectExpr(
            "*", f"{quote(ols_model.response)} - {linear_predictor_sql(terms)} AS error"
        )
        .groupBy(*keys)
        .agg(expr(f"avg({kernel}) AS density"), expr(f"{weight_norms} AS roots"), *also)
    )
    return (
        join_summary(sandwich_df, fits_df, keys)
        .selectExpr("*", "posexplode(terms) AS (place, term)")
        .selectExpr(
            *keys,
            "term",
            "n",
            "line[place] AS coef",
            "try_divide(roots[place], density) AS std_err",
            "try_divide(coef, std_err) AS t_stat",
            *sandwich_df.drop(*keys, "density", "roots").columns,
        )
        .withColumn("p_value", t_two_sided_p_value("t_stat", f"n - {len(terms) + 1}"))
    )


def _bandwidths(stats_df: DataFrame, alpha: float) -> DataFrame:
    critical_value = NormalDist().inv_cdf(1 - alpha / 2)
    tau_bandwidth = f"cbrt({critical_value**2}D * 1.5D * exp(-z * z) / (2 * pi()) / (2 * z * z + 1) / n)"
    probit_width = f"{probit_sql('tau + reach')} - {probit_sql('tau - reach')}"
    scale = "least(response_sd, (q75 - q25) / 1.34D)"
    is_defined = "scale > 0 AND reach < least(tau, 1 - tau)"
    return (
        stats_df.selectExpr("*", f"{probit_sql('tau')} AS z")
        .selectExpr("*", f"{tau_bandwidth} AS reach", f"{scale} AS scale")
        .selectExpr(
            "*", f"IF({is_defined}, scale * ({probit_width}), NULL) AS bandwidth"
        )
    )


def _cells(
    df: DataFrame, y: str, terms: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    z_scores = [
        f"({quote(term)} - means[{i}]) / sds[{i}]"
        for i, term in enumerate(terms, start=1)
    ]
    # Bin near-zero residuals separately so that rounding error does not determine their sign.
    residual_bin = f"floor(asinh(_residual / band) * {RESIDUAL_RESOLUTION})"
    bin_exprs = [f"IF(abs(_residual) < 1e-6 * band, 0.5D, {residual_bin})"] + [
        f"floor(asinh({z_score}) * {PREDICTOR_RESOLUTION / len(terms) ** 2}D)"
        for z_score in z_scores
    ]
    return (
        df.selectExpr("*", f"{quote(y)} - {linear_predictor_sql(terms)} AS _residual")
        .groupBy(*keys, expr(f"xxhash64({', '.join(bin_exprs)}) AS _cell"))
        .agg(
            expr("count(*) AS _weight"),
            expr("avg(_residual) AS _residual"),
            expr("sum(_residual * (tau - int(_residual < 0))) AS _loss"),
            *(
                expr(f"avg({z_score}) AS _score{i}")
                for i, z_score in enumerate(z_scores)
            ),
        )
    )


def _refine_fit(tolerance: float, cells: pa.Table) -> Iterator[dict]:
    """Accept the trial coefficients if they lower the loss; fit the cells for the next trial."""
    cells = cells.sort_by("_cell")
    (state,) = cells.slice(0, 1).to_pylist()
    tau = state["tau"]
    trial_coef = np.array(state["trial"])
    means = np.array(state["means"][1:])
    sds = np.array(state["sds"][1:])
    weights = cells["_weight"].to_numpy().astype(float)
    z_scores = [cells[f"_score{i}"].to_numpy() for i in range(len(sds))]
    design = np.column_stack([np.ones(len(weights)), *z_scores]) * weights[:, None]
    target = cells["_residual"].to_numpy() * weights

    delta, lower_bound = _interior_point(design, target, tau)
    next_coef = (
        trial_coef + np.r_[delta[0] - delta[1:] @ (means / sds), delta[1:] / sds]
    )
    loss = cells["_loss"].to_numpy().sum()
    if loss < state["loss"]:
        state |= {"coef": trial_coef, "loss": loss}
    else:
        next_coef = (next_coef + state["coef"]) / 2
    lower_bound = min(max(lower_bound, state["lower_bound"]), state["loss"])
    rounding_tolerance = (
        1e-15 * state["n"] * (np.abs(trial_coef) @ np.r_[1, np.abs(means) + sds])
    )
    yield state | {
        "trial": next_coef,
        "band": min(
            state["band"] / 4,
            (state["loss"] + rounding_tolerance) / state["n"] + 1e-300,
        ),
        "lower_bound": lower_bound,
        "converged": bool(
            state["loss"] - lower_bound <= tolerance * lower_bound + rounding_tolerance
        ),
    }


def _interior_point(
    design: np.ndarray, target: np.ndarray, tau: float
) -> tuple[np.ndarray, float]:
    """Minimise the pinball loss with a primal-dual interior-point method.

    Returns the coefficients and the dual lower bound on the loss.
    """
    coef = np.zeros(design.shape[1])
    scale = np.abs(target).mean()
    dual = np.full(len(target), 1 - tau)
    slack = np.full(len(target), tau)
    pos_resid = target.clip(0) + scale
    neg_resid = (-target).clip(0) + scale
    for _ in range(100):
        duality_gap = dual @ neg_resid + slack @ pos_resid
        if duality_gap <= 1e-11 * scale * len(target):
            break
        barrier = 0.1 * duality_gap / (2 * len(target))
        weight = 1 / (pos_resid / slack + neg_resid / dual)
        rhs = pos_resid - neg_resid + barrier / dual - barrier / slack
        weighted_design = design.T * weight
        d_coef = np.linalg.lstsq(
            weighted_design @ design, weighted_design @ rhs, rcond=None
        )[0]
        d_dual = weight * (rhs - design @ d_coef)
        d_pos_resid = (barrier + pos_resid * d_dual) / slack - pos_resid
        d_neg_resid = (barrier - neg_resid * d_dual) / dual - neg_resid
        dual_step = 0.99 / max(0.99, (-d_dual / dual).max(), (d_dual / slack).max())
        primal_step = 0.99 / max(
            0.99, (-d_pos_resid / pos_resid).max(), (-d_neg_resid / neg_resid).max()
        )
        dual = dual + dual_step * d_dual
        slack = slack - dual_step * d_dual
        coef = coef + primal_step * d_coef
        pos_resid = pos_resid + primal_step * d_pos_resid
        neg_resid = neg_resid + primal_step * d_neg_resid
    return coef, (target - design @ coef) @ (dual - (1 - tau))

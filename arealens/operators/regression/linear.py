"""Fit and apply least-squares models, one per group.

Dummy variables are never materialized per row. Moments of the numeric columns are aggregated per
cell (combination of factor levels). Within a cell, every term is either a constant or one of those
columns, so the moments of any design can be derived from the cell moments. This lets multiple
designs share a single scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, to_json

from arealens.functions.numeric import finite_sql
from arealens.functions.sql import array_sql, literal, quote
from arealens.operators.cleaning import (
    complete_cases,
    complete_numeric_cases,
    is_complete_sql,
)
from arealens.operators.regression.design import INTERCEPT, Design, Term
from arealens.operators.regression.levels import LevelMoments
from arealens.operators.regression.moments import (
    CellMoments,
    Moments,
    cell_moments,
    least_squares,
    lengths,
    pool_moments,
    pool_moments_by_cell,
)
from arealens.runtime.expressions import with_pushdown_barrier
from arealens.runtime.lookups import join_summary, materialize
from arealens.runtime.tasks import apply_to_groups

# A row whose leverage is this close to 1 determines its own fit, which leaves HC3 undefined.
LEVERAGE_TOLERANCE = 1e-9
HC3_SUMS = ("_variances", "_leverage")
# Each model is solved in a single task, so higher-cardinality factors must be absorbed.
MAX_TERMS = 1_000

_CELLS_PER_MERGE = 256
_MODEL_SCHEMA = """
    model string, n bigint, design_rank int, terms array<string>, baselines array<string>,
    coef array<double>, std_err array<double>, rss double, ess double, response_mean double,
    means array<double>, sds array<double>, influence array<double>, condition_number double
"""


@dataclass(frozen=True)
class LinearModel:
    """Fitted models, stored as one row of ``table`` per ``by`` group and ``variants`` value.

    The arrays ``coef``, ``std_err``, ``means`` and ``sds`` (population) are aligned with ``terms``,
    intercept first. ``rss`` and ``ess`` are the residual and explained sums of squares. If
    ``asymptotic`` is set, inference uses the normal distribution instead of Student's t. Dummies
    of an ``absorbed`` factor are excluded from ``terms`` and derived from its per-level moments.
    """

    table: DataFrame
    response: str
    design: Design
    by: tuple[str, ...]
    variants: tuple[str, ...] = ()
    asymptotic: bool = False
    absorbed: LevelMoments | None = None

    @property
    def keys(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row of ``table``."""
        return (*self.by, *self.variants)

    def where(self, condition: str) -> LinearModel:
        """Filter the models by a SQL condition on ``table``."""
        return replace(self, table=self.table.where(condition))


def term_sql(array_col: str, term: str) -> str:
    """Build SQL that looks up ``term`` in a model's array column, or null if the term is absent."""
    return f"get({array_col}, int(array_position(terms, {literal(term)})) - 1)"


def model_ladder(
    df: DataFrame,
    y: str,
    designs: Mapping[str, Design | Sequence[str]],
    by: Sequence[str] = (),
    min_n: int = 1,
) -> LinearModel:
    """Fit multiple designs on the rows that are complete for all of them.

    The ``model`` column holds the design name. Groups with fewer than ``min_n`` complete rows are
    skipped. Collinear designs get the minimum-norm solution.
    """
    combined_design = Design.covering([Design.of(terms) for terms in designs.values()])
    level_cols = [
        factor.levels_col for factor in combined_design.factors if factor.levels_col
    ]
    complete_df = (
        complete_cases(df, combined_design.categories)
        if combined_design.categories
        else df
    )
    keys = list(dict.fromkeys([*by, *combined_design.categories, *level_cols]))
    # Arrow cannot group by array columns, so serialize the level lists to JSON for the tasks.
    complete_df = complete_df.withColumns({name: to_json(name) for name in level_cols})
    cells = cell_moments(complete_df, [*combined_design.variables, y], keys)
    levels = {name: from_json(name, df.schema[name].dataType) for name in level_cols}
    return fit_cells(
        replace(cells, table=cells.table.withColumns(levels)), y, designs, by, min_n
    )


def fit_cells(
    cells: CellMoments,
    y: str,
    designs: Mapping[str, Design | Sequence[str]],
    by: Sequence[str] = (),
    min_n: int = 1,
) -> LinearModel:
    """Fit multiple designs from precomputed cell moments, as in :func:`model_ladder`.

    The cell keys must include ``by`` and the factor columns.
    """
    designs = {name: Design.of(terms) for name, terms in designs.items()}
    combined_design = Design.covering(list(designs.values()))
    fit_group = partial(
        _fit_designs, designs, y, cells.variables, combined_design.categories, min_n
    )
    models_df = materialize(apply_to_groups(cells.table, by, fit_group, _MODEL_SCHEMA))
    return LinearModel(models_df, y, combined_design, tuple(by), variants=("model",))


def ols_of_cells(
    cells: CellMoments,
    y: str,
    terms: Sequence[str],
    by: Sequence[str] = (),
    min_n: int = 1,
) -> LinearModel:
    """Fit :func:`ols` from precomputed cell moments whose keys include ``by``."""
    return replace(fit_cells(cells, y, {"ols": terms}, by, min_n), variants=())


def ols(
    df: DataFrame,
    y: str,
    terms: Design | Sequence[str],
    by: Sequence[str] = (),
    min_n: int = 1,
) -> LinearModel:
    """Fit OLS with an intercept for each group with at least ``min_n`` complete rows."""
    return replace(model_ladder(df, y, {"ols": terms}, by, min_n), variants=())


def predict(df: DataFrame, model: LinearModel, how: str = "inner") -> DataFrame:
    """Add a ``fitted`` column and, if ``df`` contains the response, a ``residual`` column.

    Both are null for incomplete rows. Rows in groups without a model are dropped unless
    ``how="left"``. Factor levels with no term in the model are treated as the baseline.
    """
    design = model.design
    summands = [linear_predictor_sql(design.numeric)]
    for factor in design.factors:
        multipliers = {"": "1"} | {
            f"{alias}:": quote(col) for alias, col in factor.slopes.items()
        }
        for prefix, multiplier in multipliers.items():
            term = (
                f"concat({literal(f'{prefix}{factor.label}=')}, {quote(factor.column)})"
            )
            summands.append(f"coalesce(_by_term[{term}], 0) * {multiplier}")
    coefficients_df = model.table.selectExpr(
        *model.keys,
        *(
            f"coalesce({term_sql('coef', term)}, 0) AS _coef{i}"
            for i, term in enumerate([INTERCEPT, *design.numeric])
        ),
        *(["map_from_arrays(terms, coef) AS _by_term"] if design.factors else []),
    )
    joined_df = join_summary(df, coefficients_df, model.by, how)
    required_cols = [*design.variables, *design.categories]
    if model.absorbed:
        absorbed_cols = model.absorbed.factor.columns
        effects_df = model.absorbed.effects(model.table).select(
            *model.keys, *absorbed_cols, "_coef"
        )
        joined_df = join_summary(
            joined_df, effects_df, [*model.keys, *absorbed_cols], "left"
        )
        required_cols = [*required_cols, *absorbed_cols]
        summands.append("coalesce(_coef, 0)")
    is_complete = is_complete_sql(df, required_cols)
    scored_df = joined_df.selectExpr(
        *map(quote, df.columns),
        *model.variants,
        f"IF({is_complete}, {' + '.join(summands)}, NULL) AS fitted",
    )
    scored_df = with_pushdown_barrier(scored_df, "fitted")
    if model.response not in df.columns:
        return scored_df
    return scored_df.selectExpr(
        "*", f"{finite_sql(model.response)} - fitted AS residual"
    )


def unpack_array_sql(array_col: str, size: int, prefix: str = "_coef") -> list[str]:
    """Build SQL to unpack an array into non-nullable columns for much faster per-row access."""
    return [f"coalesce({array_col}[{i}], 0) AS {prefix}{i}" for i in range(size)]


def linear_predictor_sql(numeric_cols: Sequence[str]) -> str:
    """Build SQL for the linear predictor from coefficients unpacked by :func:`unpack_array_sql`."""
    products = (
        f"_coef{i} * {quote(name)}" for i, name in enumerate(numeric_cols, start=1)
    )
    return "(" + " + ".join(["_coef0", *products]) + ")"


def with_influence(
    df: DataFrame, model: LinearModel, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return a numeric model's variables with each row's ``residual``, ``leverage`` and weights.

    ``weight<j>`` is the weight of the row's response in coefficient j. Every sandwich estimate of
    that coefficient's variance is a sum over its squared weights.
    """
    if model.design.factors or model.absorbed or model.variants:
        raise ValueError(
            "Row weights are available for a single design of numeric terms."
        )
    numeric_cols = model.design.numeric
    n_terms = len(numeric_cols) + 1
    params_df = model.table.selectExpr(
        *model.by,
        "1 / n AS _share",
        *unpack_array_sql("coef", n_terms),
        *unpack_array_sql("means", n_terms, "_mean"),
        *unpack_array_sql("influence", n_terms * n_terms, "_influence"),
    )
    centred = [
        "1",
        *(
            f"({quote(name)} - _mean{i})"
            for i, name in enumerate(numeric_cols, start=1)
        ),
    ]
    weights = [
        " + ".join(
            f"_influence{j * n_terms + i} * {centred[i]}" for i in range(n_terms)
        )
        for j in range(n_terms)
    ]
    leverage = " + ".join(
        ["_share", *(f"weight{j} * {centred[j]}" for j in range(1, n_terms))]
    )
    complete_df = complete_numeric_cases(
        df, [*numeric_cols, model.response], [*model.by, *passthrough_cols]
    )
    return join_summary(complete_df, params_df, model.by).selectExpr(
        *map(quote, complete_df.columns),
        *(f"{weight} AS weight{j}" for j, weight in enumerate(weights)),
        f"{leverage} AS leverage",
        f"{quote(model.response)} - {linear_predictor_sql(numeric_cols)} AS residual",
    )


def robust(df: DataFrame, model: LinearModel) -> LinearModel:
    """Return the model with HC3 standard errors (MacKinnon and White, 1985).

    Requires one additional scan of ``df``.
    """
    return with_hc3(
        model, with_influence(df, model).groupBy(*model.by).agg(*hc3_sums(model))
    )


def hc3_sums(model: LinearModel) -> list[Column]:
    """Build the aggregates over :func:`with_influence` output that :func:`with_hc3` needs.

    These are exposed separately so they can share a scan with other aggregates.
    """
    adjusted_residual = "try_divide(residual, 1 - leverage)"
    sums = (
        f"sum(pow(weight{j} * {adjusted_residual}, 2))"
        for j in range(len(model.design.numeric) + 1)
    )
    return [
        expr(sql).alias(name)
        for sql, name in zip((array_sql(sums), "max(leverage)"), HC3_SUMS)
    ]


def with_hc3(model: LinearModel, sums_df: DataFrame) -> LinearModel:
    """Return the same model as :func:`robust`, using precomputed :func:`hc3_sums`.

    ``sums_df`` may hold partial aggregates over any partitioning of each group's rows.
    """
    std_errors = array_sql(
        f"sqrt(sum(_variances[{j}]))" for j in range(len(model.design.numeric) + 1)
    )
    agg_exprs = expr(f"{std_errors} AS _errors"), F.max("_leverage").alias("_leverage")
    std_err_sql = (
        f"IF(_leverage < 1 - {LEVERAGE_TOLERANCE}, error * int(rss > 0), NULL)"
    )
    models_df = join_summary(
        sums_df.groupBy(*model.by).agg(*agg_exprs), model.table, model.by
    ).selectExpr(
        "* EXCEPT (std_err, _errors, _leverage)",
        f"transform(_errors, error -> {std_err_sql}) AS std_err",
    )
    return replace(model, table=materialize(models_df), asymptotic=True)


def ols_hc3(
    df: DataFrame, y: str, terms: Sequence[str], by: Sequence[str] = (), min_n: int = 1
) -> LinearModel:
    """Fit :func:`ols` with heteroskedasticity-consistent (HC3) standard errors."""
    return robust(df, ols(df, y, terms, by, min_n))


def _fit_designs(
    designs: Mapping[str, Design],
    y: str,
    variables: Sequence[str],
    categories: list[str],
    min_n: int,
    rows: pa.Table,
) -> Iterator[dict]:
    cells = pool_moments_by_cell(rows, categories)
    if sum(cell.n for cell in cells.values()) < min_n:
        return
    cell_levels = [dict(zip(categories, key)) for key in cells]
    for name, design in designs.items():
        levels = [
            (
                rows[factor.levels_col][0].as_py()
                if factor.levels_col
                else factor.arrange(cell[factor.column] for cell in cell_levels)
            )
            for factor in design.factors
        ]
        terms = design.terms(levels)
        if len(terms) > MAX_TERMS:
            raise ValueError(
                f"Model {name} has over {MAX_TERMS} terms. Use fixed_effects()."
            )
        expand = partial(_expand_to_term_moments, [*terms.values(), Term(y)], variables)
        pooled = []
        for batch in batched(
            map(expand, cell_levels, cells.values()), _CELLS_PER_MERGE
        ):
            pooled = [pool_moments([*pooled, *batch])]
        yield {
            "model": name,
            "terms": [INTERCEPT, *terms],
            "baselines": [str(baseline) for baseline, *_ in levels],
            **_solve(*pooled),
        }


def _expand_to_term_moments(
    terms: list[Term], variables: Sequence[str], levels: dict, cell: Moments
) -> Moments:
    """Convert the moments of a cell's variables into moments of the design terms."""
    matrix = np.zeros((len(terms), len(variables)))
    offset = np.zeros(len(terms))
    for i, term in enumerate(terms):
        if term.category and levels[term.category] != term.level:
            continue
        if term.variable:
            matrix[i, variables.index(term.variable)] = 1
        else:
            offset[i] = 1
    return cell.transform(matrix, offset)


def _solve(moments: Moments) -> dict:
    fit = least_squares(moments)
    n_terms, dof = len(fit.coef), moments.n - fit.rank
    rss = fit.rss if dof > 0 else 0.0
    return {
        "n": moments.n,
        "design_rank": fit.rank,
        "coef": fit.coef,
        "std_err": (
            lengths(fit.root.T) * np.sqrt(rss / dof) if dof > 0 else [None] * n_terms
        ),
        "rss": rss,
        "ess": fit.ess,
        "response_mean": moments.mean[-1],
        "means": np.r_[1, moments.mean[:-1]],
        "sds": np.r_[0, moments.spread()[:-1] / moments.n**0.5],
        "influence": fit.influence.ravel(),
        "condition_number": np.linalg.cond(fit.root) if fit.rank == n_terms else None,
    }

"""Shuffled k-fold cross-validation. Models for all folds and groups are fitted in one scan."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from arealens.functions.numeric import variance_sql
from arealens.functions.sql import quote
from arealens.operators.cleaning import complete_cases
from arealens.operators.ranking import split_at_random
from arealens.operators.regression.linear import linear_predictor_sql, unpack_array_sql
from arealens.operators.regression.moments import (
    CellMoments,
    cell_moments,
    least_squares,
    pool_moments,
    pool_moments_by_cell,
)
from arealens.runtime.expressions import with_pushdown_barrier
from arealens.runtime.lookups import join_summary, materialize
from arealens.runtime.tasks import apply_to_groups

DEFAULT_SEED = 42


@dataclass(frozen=True)
class CrossValidation:
    """Cross-validation results.

    ``predictions`` contains the input rows with their ``fold`` and out-of-fold ``prediction``.
    ``folds`` contains ``n_test``, ``rmse``, ``mae`` and ``r2`` for each fold.
    """

    predictions: DataFrame
    folds: DataFrame
    by: tuple[str, ...]

    def summary(self) -> DataFrame:
        """Return each metric's unweighted ``_mean`` and population ``_std`` across folds.

        Both are null if the metric is null for any fold.
        """
        agg_exprs = [
            f"IF(count({metric}) = count(*), {function}({metric}), NULL) AS {metric}_{suffix}"
            for metric in ("rmse", "mae", "r2")
            for suffix, function in (("mean", "avg"), ("std", "stddev_pop"))
        ]
        return self.folds.groupBy(*self.by).agg(*map(expr, agg_exprs))


def fold_end_positions(k: int) -> list[str]:
    """Return SQL for the end position of all but the last fold, for ``ranking.split_by_rank``."""
    if k < 2:
        raise ValueError("Validation needs at least two folds.")
    return [
        f"{fold} * (n div {k}) + least({fold}, pmod(n, {k})) - 1"
        for fold in range(1, k)
    ]


def assign_folds(
    df: DataFrame,
    k: int,
    id_col: str,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    min_n: int = 1,
) -> DataFrame:
    """Add a seeded random ``fold`` from 1 to ``k``. The first n mod k folds get one extra row."""
    return (
        split_at_random(df, id_col, fold_end_positions(k), by, seed)
        .where(f"n >= {min_n}")
        .selectExpr("* EXCEPT (n, part_no)", "part_no AS fold")
    )


def cross_validate(
    df: DataFrame,
    y: str,
    terms: Sequence[str],
    k: int,
    id_col: str,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    min_n: int = 1,
) -> CrossValidation:
    """Predict each complete row using a model fitted on the other folds of its group."""
    folded_df = assign_folds(
        complete_cases(df, [*terms, y]), k, id_col, by, seed, max(min_n, k)
    )
    return validate_folds(folded_df, y, terms, by)


def validate_folds(
    df: DataFrame,
    y: str,
    terms: Sequence[str],
    by: Sequence[str] = (),
    min_n: int = 1,
    cells: CellMoments | None = None,
    extra_aggs: Sequence[Column] = (),
) -> CrossValidation:
    """Cross-validate like :func:`cross_validate`, using an existing integer ``fold`` column.

    Pass ``cells`` to reuse precomputed moments of these rows by group and fold.
    ``extra_aggs`` are computed in the same scan as the error metrics and added to ``folds``.
    """
    keys = [*by, "fold"]
    complete_df = complete_cases(df, [*terms, y, "fold"])
    cells = cells or cell_moments(complete_df, [*terms, y], keys)
    fit = partial(_fit_fold_models, cells.places([*terms, y]), min_n)
    models = apply_to_groups(cells.table, by, fit, "fold int, coef array<double>")
    joined = join_summary(
        complete_df,
        models.selectExpr(*keys, *unpack_array_sql("coef", len(terms) + 1)),
        keys,
    )
    predicted = joined.selectExpr(
        *map(quote, df.columns), f"{linear_predictor_sql(terms)} AS prediction"
    )
    predictions = with_pushdown_barrier(predicted, "prediction")
    fold_metrics = prediction_metrics(predictions, y, "prediction", keys, extra_aggs)
    fold_metrics = fold_metrics.withColumnRenamed("n", "n_test").drop("mean_error")
    return CrossValidation(predictions, materialize(fold_metrics), tuple(by))


def prediction_metrics(
    df: DataFrame,
    y: str,
    prediction: str,
    by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``n``, ``mean_error``, ``rmse``, ``mae`` and ``r2`` over rows with both values.

    ``r2`` uses the mean of the evaluated rows as its baseline, so it can be negative. It is null
    if ``y`` is constant.
    """
    agg_exprs = [
        "count(*) AS n",
        "avg(_error) AS mean_error",
        "sqrt(avg(_error * _error)) AS rmse",
        "avg(abs(_error)) AS mae",
        f"1 - try_divide(avg(_error * _error), {variance_sql(quote(y), ddof=0)}) AS r2",
    ]
    return (
        complete_cases(df, [y, prediction])
        .selectExpr("*", f"{quote(y)} - {quote(prediction)} AS _error")
        .groupBy(*by)
        .agg(*map(expr, agg_exprs), *extra_aggs)
    )


def _fit_fold_models(places: list[int], min_n: int, rows: pa.Table) -> Iterator[dict]:
    fold_moments = {
        fold: cell.select(places)
        for fold, cell in pool_moments_by_cell(rows, ["fold"]).items()
    }
    if sum(cell.n for cell in fold_moments.values()) < min_n:
        return
    for held_out in fold_moments:
        if training := [
            moments for fold, moments in fold_moments.items() if fold != held_out
        ]:
            yield {
                "fold": held_out[0],
                "coef": least_squares(pool_moments(training)).coef,
            }

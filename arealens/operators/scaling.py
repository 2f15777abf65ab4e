"""Z-score standardization and min-max scaling within groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arealens.functions.numeric import finite_sql, min_max_scale, variance_sql
from arealens.functions.sql import literal, quote
from arealens.operators.hypothesis import variance_components
from arealens.operators.summaries import group_means
from arealens.runtime.expressions import with_pushdown_barrier
from arealens.runtime.lookups import join_summary, materialize


def zscore_sql(value: str, mean: str, sd: str, constant: float | None = 0.0) -> str:
    """Return SQL for the z-score of ``value``, or ``constant`` for zero variance. Preserves nulls."""
    fallback = "NULL" if constant is None else f"{constant}D"
    return (
        f"CASE WHEN {sd} > 0 THEN ({value} - {mean}) / {sd} "
        f"WHEN {value} IS NOT NULL THEN {fallback} END"
    )


def zscore(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    ddof: int = 0,
    constant: float | None = 0.0,
    over: DataFrame | None = None,
) -> DataFrame:
    """Add ``<col>_std``, the z-score of each value within its group.

    ``ddof`` is 0 for the population and 1 for the sample standard deviation. Groups with zero
    variance get ``constant``. Means and standard deviations are computed from ``over``, which
    defaults to ``df``.
    """
    values = [finite_sql(col) for col in cols]
    moments = (
        (df if over is None else over)
        .groupBy(*by)
        .agg(
            *(expr(f"avg({value}) AS _mean{i}") for i, value in enumerate(values)),
            *(
                expr(f"sqrt({variance_sql(value, ddof)}) AS _sd{i}")
                for i, value in enumerate(values)
            ),
        )
    )
    score_exprs = [
        f"{zscore_sql(value, f'_mean{i}', f'_sd{i}', constant)} AS {quote(cols[i] + '_std')}"
        for i, value in enumerate(values)
    ]
    scored = join_summary(df, moments, by, "left").selectExpr(
        *map(quote, df.columns), *score_exprs
    )
    return with_pushdown_barrier(scored, *(f"{col}_std" for col in cols))


def minmax(
    df: DataFrame,
    output_names: Mapping[str, str],
    by: Sequence[str] = (),
    over: DataFrame | None = None,
) -> DataFrame:
    """Add columns min-max scaled to [0, 1] within each group.

    ``output_names`` maps source columns to output columns. Minimums and maximums are computed
    from ``over``, which defaults to ``df``.
    """
    values = [finite_sql(col) for col in output_names]
    bounds = (
        (df if over is None else over)
        .groupBy(*by)
        .agg(
            *(expr(f"min({value}) AS _low{i}") for i, value in enumerate(values)),
            *(expr(f"max({value}) AS _high{i}") for i, value in enumerate(values)),
        )
    )
    scaled_cols = [
        min_max_scale(values[i], f"_low{i}", f"_high{i}").alias(name)
        for i, name in enumerate(output_names.values())
    ]
    return join_summary(df, bounds, by, "left").select(
        *map(quote, df.columns), *scaled_cols
    )


def minmax_profile(df: DataFrame, group_col: str, cols: Sequence[str]) -> DataFrame:
    """Return radar chart data: group means, also min-max scaled across groups as ``<col>_norm``."""
    means = materialize(group_means(df, cols, [group_col]).drop("n_rows"))
    return minmax(means, {col: f"{col}_norm" for col in cols})


def pressure_profile(
    moments: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean within-group z-score of each ``label`` in ``hypothesis.group_moments``.

    Returns ``n_rows`` and ``<col>_std``. Scores use the sample standard deviation and are null
    when the variance is zero.
    """
    moments = materialize(moments)
    sd_expr = "sqrt(try_divide(between_squares + within_squares, n - 1)) AS sd"
    overall = variance_components(moments, by).selectExpr(
        *by, "outcome", "grand_mean", sd_expr
    )
    score_exprs = (
        f"max(try_divide(mean - grand_mean, sd)) FILTER (WHERE outcome = {literal(col)}) "
        f"AS {quote(col + '_std')}"
        for col in cols
    )
    grouped = join_summary(moments, overall, [*by, "outcome"]).groupBy(
        *by, "label", "n_rows"
    )
    return grouped.agg(*map(expr, score_exprs))


def combined_pressure(df: DataFrame, raw_col: str, zscore_col: str) -> DataFrame:
    """Add ``combined_pressure``, the sum of an unscaled column and a z-scored column."""
    return df.withColumn(
        "combined_pressure", expr(f"{finite_sql(raw_col)} + {quote(zscore_col)}")
    )

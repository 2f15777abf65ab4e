"""Tidy summary tables for fitted models. Only :func:`nested_f_test` scans the input data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, inline, lit

from arealens.functions.distributions import (
    f_upper_tail,
    normal_two_sided_p_value,
    t_critical,
    t_two_sided_p_value,
)
from arealens.functions.sql import array_sql, literal, quote
from arealens.operators.regression.design import Design
from arealens.operators.regression.levels import LevelMoments
from arealens.operators.regression.linear import LinearModel, model_ladder, term_sql
from arealens.runtime.lookups import join_summary, materialize

_DOF = "(n - design_rank)"
_LOG_LIKELIHOOD = "(-n / 2 * (ln(2 * pi() * rss / n) + 1))"

# SQL expressions over a model row. Each evaluates to null when the metric is undefined.
FIT_METRICS = {
    "n": "n",
    "design_rank": "design_rank",
    "rss": "rss",
    "r2": "try_divide(ess, ess + rss)",
    "adj_r2": f"1 - try_divide(rss * (n - 1), (ess + rss) * {_DOF})",
    "f_stat": f"try_divide(ess * {_DOF}, rss * (design_rank - 1))",
    "log_likelihood": _LOG_LIKELIHOOD,
    "aic": f"-2 * {_LOG_LIKELIHOOD} + 2 * design_rank",
    "bic": f"-2 * {_LOG_LIKELIHOOD} + ln(n) * design_rank",
}


def fit_metrics(model: LinearModel) -> DataFrame:
    """Return one row per model with the ``FIT_METRICS`` and the overall F-test p-value.

    Fixed-effects models also include ``n_levels`` and ``within_r2``, the proportion of
    within-level variance explained.
    """
    metric_cols = list(FIT_METRICS)
    metric_cols.insert(metric_cols.index("f_stat") + 1, "f_pvalue")
    if model.absorbed:
        metric_cols += [
            "n_levels",
            "try_divide(within_ess, within_ess + rss) AS within_r2",
        ]
    return _with_metrics(model).selectExpr(*map(quote, model.keys), *metric_cols)


def coef_table(
    model: LinearModel, repeat: Sequence[str] = (), alpha: float = 0.05
) -> DataFrame:
    """Return one row per model and ``term`` with ``coef``, ``std_err``, ``t_stat``, ``p_value``
    and the confidence interval ``ci_lower`` to ``ci_upper``.

    ``repeat`` lists fit metrics or SQL expressions over the model row to include on every row.
    """
    if model.asymptotic:
        critical_value = lit(NormalDist().inv_cdf(1 - alpha / 2))
        p_value = normal_two_sided_p_value("t_stat")
    else:
        critical_value = t_critical(_DOF, alpha)
        p_value = t_two_sided_p_value("t_stat", _DOF)
    models_df = _with_metrics(model).withColumn("_critical", critical_value)
    return (
        _with_terms(models_df, model.absorbed)
        .selectExpr("*", "try_divide(_coef, _std_err) AS t_stat")
        .withColumn("p_value", p_value)
        .selectExpr(
            *model.keys,
            "term",
            "_coef AS coef",
            "_std_err AS std_err",
            "t_stat",
            "p_value",
            "_coef - _critical * _std_err AS ci_lower",
            "_coef + _critical * _std_err AS ci_upper",
            *repeat,
        )
    )


def align_models(model: LinearModel, repeat: Sequence[str] = ()) -> DataFrame:
    """Return one row per model and ``term``, over the union of all models' terms.

    ``coef`` is null where ``in_model`` is false.
    """
    all_terms_df = model.table.selectExpr("explode(terms) AS term").agg(
        collect_set("term").alias("_every_term")
    )
    return (
        join_summary(model.table, all_terms_df, ())
        .selectExpr("*", "explode(_every_term) AS term")
        .selectExpr(
            *model.keys,
            "term",
            "array_contains(terms, term) AS in_model",
            "map_from_arrays(terms, coef)[term] AS coef",
            *repeat,
        )
    )


def compare_nested(
    models: LinearModel, full_to_restricted: Mapping[str, str]
) -> DataFrame:
    """Run an F-test of each full model in ``full_to_restricted`` against its restricted model."""

    def build_metric_sql(model_name: str, metric: str) -> str:
        return f"max(IF(model = {literal(model_name)}, {metric}, NULL))"

    comparisons = array_sql(
        f"""named_struct(
            'model', {literal(full)}, 'n', max(n),
            'df_restricted', {build_metric_sql(restricted, _DOF)}, 'df_full', {build_metric_sql(full, _DOF)},
            'rss_restricted', {build_metric_sql(restricted, "rss")}, 'rss_full', {build_metric_sql(full, "rss")},
            'gain', greatest({build_metric_sql(full, "ess")} - {build_metric_sql(restricted, "ess")}, 0))"""
        for full, restricted in full_to_restricted.items()
    )
    numerator_dof = "(df_restricted - df_full)"
    return (
        models.table.groupBy(*models.by)
        .agg(expr(f"{comparisons} AS comparisons"))
        .select(*models.by, inline("comparisons"))
        .where("n IS NOT NULL")
        .selectExpr(
            "* EXCEPT (gain)",
            f"try_divide(gain * df_full, rss_full * {numerator_dof}) AS f_stat",
        )
        .withColumn("p_value", f_upper_tail("f_stat", numerator_dof, "df_full"))
    )


def nested_f_test(
    df: DataFrame,
    y: str,
    restricted: Design | Sequence[str],
    full: Design | Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Test whether the extra terms of ``full`` improve on ``restricted``, on the same rows."""
    models = model_ladder(df, y, {"restricted": restricted, "full": full}, by)
    return compare_nested(models, {"full": "restricted"}).drop("model")


def focus_table(model: LinearModel, term: str) -> DataFrame:
    """Return ``n``, ``r2``, ``adj_r2`` and a term's ``coef`` and ``p_value`` to compare strata."""
    coef = term_sql("coef", term)
    std_err = term_sql("std_err", term)
    return _with_metrics(model).select(
        *model.keys,
        "n",
        "r2",
        "adj_r2",
        expr(coef).alias("coef"),
        t_two_sided_p_value(f"try_divide({coef}, {std_err})", _DOF).alias("p_value"),
    )


def _with_terms(models_df: DataFrame, absorbed: LevelMoments | None) -> DataFrame:
    """Explode each model into one row per ``term``, with its ``_coef`` and ``_std_err``."""
    explode_sql = "inline(arrays_zip(terms, coef, std_err)) AS (term, _coef, _std_err)"
    if not absorbed:
        return models_df.selectExpr("*", explode_sql)
    models_df = materialize(models_df)
    terms_df = models_df.selectExpr("*", explode_sql)
    return terms_df.union(
        absorbed.effects(models_df).select(*map(quote, terms_df.columns))
    )


def _with_metrics(model: LinearModel) -> DataFrame:
    metrics = {name: expr(formula) for name, formula in FIT_METRICS.items()}
    metrics["f_pvalue"] = f_upper_tail(FIT_METRICS["f_stat"], "design_rank - 1", _DOF)
    return model.table.withColumns(metrics)

"""Counts, means, medians and descriptive statistics per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, inline, row_number

from arealens.functions.numeric import finite_sql, variance_sql
from arealens.functions.sql import array_sql, literal, quote
from arealens.operators.order_statistics import quantile_edges
from arealens.operators.reshape import (
    melt_numbered,
    restore_column_names,
    roll_up,
    with_empty_partials,
)
from arealens.runtime.lookups import join_summary, join_groups, materialize
from arealens.runtime.tasks import run_concurrently

# Aggregate expressions over the ``value`` column of a melted DataFrame.
MOMENTS = {
    "n": "count(value)",
    "missing_pct": "100 * count_if(value IS NULL) / count(*)",
    "mean": "avg(value)",
    "std": f"sqrt({variance_sql('value', ddof=1)})",
    "min_value": "min(value)",
    "max_value": "max(value)",
}
_PARTIAL_MOMENTS = (
    "count(*) AS n_rows",
    "var_pop(value) AS variance",
    *(f"{MOMENTS[name]} AS {name}" for name in ("n", "mean", "min_value", "max_value")),
)
_MERGED_MEAN = "try_divide(sum(n * mean), sum(n))"


def row_counts(
    df: DataFrame, filters: Mapping[str, str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Count each group's rows (``n_rows``) and the rows matching each named SQL filter."""
    filtered_counts = (
        F.expr(f"count_if({condition}) AS {quote(name)}")
        for name, condition in (filters or {}).items()
    )
    return df.groupBy(*by).agg(count("*").alias("n_rows"), *filtered_counts)


def value_counts(
    df: DataFrame, col: str, by: Sequence[str] = (), dropna: bool = True
) -> DataFrame:
    """Return ``n_rows`` and the within-group ``pct`` for each distinct value of ``col``."""
    filtered_df = df.where(f"{quote(col)} IS NOT NULL") if dropna else df
    counts = materialize(row_counts(filtered_df, by=[*by, col]))
    totals = counts.groupBy(*by).agg(F.sum("n_rows").alias("_total"))
    pct_expr = "100 * n_rows / _total AS pct"
    return join_summary(counts, totals, by).selectExpr("* EXCEPT (_total)", pct_expr)


def aggregate_columns(
    df: DataFrame,
    column_exprs: Mapping[str, str],
    agg_templates: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute aggregates in a single scan, returning one row per group and ``column_name``.

    ``column_exprs`` maps column names to SQL expressions. ``agg_templates`` maps output names to
    SQL aggregates, with ``{0}`` as the placeholder for the column expression.
    """
    structs = [
        f"named_struct('column_name', {literal(name)}, "
        + ", ".join(
            f"'{stat}', {template.format(expr)}"
            for stat, template in agg_templates.items()
        )
        + ")"
        for name, expr in (column_exprs or {"": "NULL"}).items()
    ]
    aggregated = df.groupBy(*by).agg(F.expr(f"{array_sql(structs)} AS _columns"))
    aggregated = aggregated.select(*by, inline("_columns"))
    return aggregated if column_exprs else aggregated.limit(0)


def group_means(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``n_rows`` and means of finite values, keeping the names of ``cols``."""
    means = (F.expr(f"avg({finite_sql(col)}) AS {quote(col)}") for col in cols)
    return df.groupBy(*by).agg(count("*").alias("n_rows"), *means)


def medians(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Compute exact medians as ``<col>_median``, one row per group with at least one value."""
    quantiles_df = quantile_edges(
        melt_numbered(df, by, cols), "value", [0.5], [*by, "_column"]
    )
    median_exprs = (
        f"max(IF(_column = {index}, quantiles[0], NULL)) AS {quote(col + '_median')}"
        for index, col in enumerate(cols)
    )
    return quantiles_df.groupBy(*by).agg(*map(F.expr, median_exprs))


def quartiles(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    exact: bool = True,
    overall: str | None = None,
    tallies: DataFrame | None = None,
) -> DataFrame:
    """Compute ``q25``, ``q50`` and ``q75`` per group and ``_column`` index.

    Quartiles are the expensive part of descriptive statistics, box plots and automatic binning.
    Jobs that need several of these for the same columns can compute the quartiles once and pass
    them as ``known``. If provided, ``tallies`` is read instead of ``df``: it is a frequency table
    of ``n_rows`` per group, ``_column`` and finite ``value``.
    """
    keys = [*by, "_column"]
    long_df = tallies or melt_numbered(df, by, cols)
    weight_col = "n_rows" if tallies else None
    edges = quantile_edges(
        long_df, "value", [0.25, 0.5, 0.75], keys, exact, overall, weight_col
    )
    return edges.selectExpr(
        *keys, *(f"quantiles[{i}] AS q{25 * (i + 1)}" for i in range(3))
    )


def describe(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    known: DataFrame | None = None,
    overall: str | None = None,
) -> DataFrame:
    """Compute descriptive statistics per group and ``column_name``: ``n``, ``missing_pct``,
    ``mean``, sample ``std``, ``min_value``, the :func:`quartiles` and ``max_value``.

    Partial aggregates are also rolled up across the ``overall`` key into rows with a null key. If
    it is the only grouping key, those rows are returned even for an empty input.
    """
    keys = [*by, "_column"]
    long_df = melt_numbered(df, by, cols)

    def compute_moments() -> DataFrame:
        if overall:
            return pooled_moments(
                long_df, keys, overall, len(cols) if len(by) == 1 else 0
            )
        return value_moments(long_df, keys)

    def get_quartiles() -> DataFrame:
        return known or quartiles(df, cols, by, overall=overall)

    stats_df = join_groups(
        *run_concurrently(df.sparkSession, compute_moments, get_quartiles), keys, "left"
    )
    return restore_column_names(
        stats_df.selectExpr("* EXCEPT (max_value)", "max_value"), cols
    )


def five_number_summary(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    overall: str | None = None,
) -> DataFrame:
    """Compute ``min_value``, the :func:`quartiles` and ``max_value``, in that column order."""
    keys = [*by, "_column"]
    names = ("min_value", "q25", "q50", "q75", "max_value")
    probs = [0, 0.25, 0.5, 0.75, 1]
    edges = quantile_edges(
        melt_numbered(df, by, cols), "value", probs, keys, overall=overall
    )
    return edges.selectExpr(
        *keys, *(f"quantiles[{i}] AS {name}" for i, name in enumerate(names))
    )


def describe_from_pair_moments(
    pair_moments: DataFrame,
    five_number_df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Build the output of :func:`describe` without rescanning the source data.

    Takes the results of ``correlation.merge_pair_moments`` and :func:`five_number_summary`. At
    least one of ``cols`` must have no missing values, because its count is used as the row count.
    """
    keys = [*by, "_column"]
    n_rows = F.max("n").over(Window.partitionBy(*by))
    moments = pair_moments.where("i = j").withColumns(
        {"_column": F.col("i"), "n_rows": n_rows}
    )
    stats_df = join_groups(moments, five_number_df, keys, "left").selectExpr(
        *keys,
        "n",
        "100 * try_divide(n_rows - n, n_rows) AS missing_pct",
        "x AS mean",
        "IF(n > 1, sqrt(xx / (n - 1)) * int(min_value < max_value), NULL) AS std",
        *five_number_df.columns[len(keys) :],
    )
    return restore_column_names(stats_df, cols)


def value_moments(long_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the single-pass statistics of :func:`describe` on melted data. Supports streaming."""
    return long_df.groupBy(*by).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in MOMENTS.items())
    )


def pooled_moments(
    long_df: DataFrame, by: Sequence[str], overall: str, n_columns: int = 0
) -> DataFrame:
    """Compute :func:`value_moments` and a rollup across the ``overall`` key in a single scan.

    The first ``n_columns`` column indices get a rollup row even if they have no values.
    """
    partials = materialize(long_df.groupBy(*by).agg(*map(F.expr, _PARTIAL_MOMENTS)))
    other_keys = [key for key in by if key != overall]
    grand_means = partials.groupBy(*other_keys).agg(
        F.expr(f"{_MERGED_MEAN} AS _centre")
    )
    partials = with_empty_partials(
        join_summary(partials, grand_means, other_keys), n_columns, "int(id) AS _column"
    )
    between_group_ss = (
        f"IF(grouping({quote(overall)}) = 1, sum(n * pow(mean - _centre, 2)), 0)"
    )
    variance = f"try_divide(sum(n * variance) + {between_group_ss}, sum(n) - 1)"
    merge_exprs = [
        "coalesce(sum(n), 0) AS n",
        "100 * (sum(n_rows) - sum(n)) / sum(n_rows) AS missing_pct",
        f"{_MERGED_MEAN} AS mean",
        f"sqrt({variance} * int(min(min_value) < max(max_value))) AS std",
        "min(min_value) AS min_value",
        "max(max_value) AS max_value",
    ]
    return roll_up(partials, by, overall, *map(F.expr, merge_exprs))


def column_summary(
    df: DataFrame, col: str, by: Sequence[str] = (), overall: str | None = None
) -> DataFrame:
    """Return ``n``, ``mean``, ``median``, ``std`` and ``missing_pct`` for a chart caption."""
    return describe(df, [col], by, overall=overall).selectExpr(
        *by, "n", "mean", "q50 AS median", "std", "missing_pct"
    )


def group_summary(
    moments: DataFrame,
    quartiles_df: DataFrame,
    cols: Sequence[str],
    key: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``<col>_mean``, ``_median``, sample ``_std`` and ``n_keyed``, the count of ``key``.

    Takes ``hypothesis.group_moments`` of ``cols`` and ``key``, and :func:`quartiles` of ``cols``.
    """
    moment_exprs = [f"max(n) FILTER (WHERE outcome = {literal(key)}) AS n_keyed"]
    median_exprs = []
    for index, col in enumerate(cols):
        outcome_filter = f"FILTER (WHERE outcome = {literal(col)})"
        moment_exprs.append(f"max(mean) {outcome_filter} AS {quote(col + '_mean')}")
        moment_exprs.append(
            f"max(sqrt(try_divide(squares, n - 1))) {outcome_filter} AS {quote(col + '_std')}"
        )
        median_exprs.append(
            f"max(q50) FILTER (WHERE _column = {index}) AS {quote(col + '_median')}"
        )
    wide_df = moments.groupBy(*by).agg(*map(F.expr, moment_exprs))
    joined = join_groups(
        wide_df, quartiles_df.groupBy(*by).agg(*map(F.expr, median_exprs)), by, "left"
    )
    output_cols = [
        quote(f"{col}_{stat}") for col in cols for stat in ("mean", "median", "std")
    ]
    return joined.select(*by, *output_cols, "n_keyed")


def tier_summary(
    df: DataFrame,
    mean_cols: Mapping[str, str],
    key_cols: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Compute each group's means and ``n_keys``, the count of distinct keys with no null fields.

    ``mean_cols`` maps output names to source columns.
    """
    return df.groupBy(*by).agg(
        *(
            F.expr(f"avg({finite_sql(col)}) AS {quote(name)}")
            for name, col in mean_cols.items()
        ),
        count_distinct(*key_cols).alias("n_keys"),
    )


def ranked_means(means: DataFrame, group_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank_no`` by descending ``mean`` to a table with one row per category label.

    Means are compared at nine decimals with ties broken by label, so floating-point summation
    order does not affect the ranking.
    """
    window = Window.partitionBy(*by).orderBy(
        F.round("mean", 9).desc_nulls_last(), group_col
    )
    return means.withColumn("rank_no", row_number().over(window))

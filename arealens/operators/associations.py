"""Pairwise association statistics for numeric and categorical columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, try_divide

from arealens.functions.numeric import finite_sql
from arealens.functions.sql import array_sql, literal, quote
from arealens.operators.cleaning import columns_of_type
from arealens.operators.correlation import corr_matrix
from arealens.operators.hypothesis import group_moments, variance_components
from arealens.operators.rank_correlation import spearman
from arealens.operators.reshape import column_name_sql, union_tagged
from arealens.runtime.lookups import join_summary, materialize
from arealens.runtime.tasks import reduce_chunks

# Maximum cardinality of a categorical column. Measures are binned when paired with a category.
MAX_CATEGORY_VALUES = 100
MEASURE_BINS = 10


def rank_associations(df: DataFrame, ids: Sequence[str] = ()) -> DataFrame:
    """Compute an ``association`` for each column pair that is robust to skew and outliers.

    The ``method`` is ``spearman`` for two numeric columns, and otherwise ``cramers_v`` with the
    bias correction of Bergsma (2013). Each pair uses its ``n`` pairwise-complete rows, and the
    result is null if either column is constant on those rows. ``column_a`` sorts before
    ``column_b``. All numeric and string columns are included except ``ids``, constant columns and
    high-cardinality string columns.
    """
    extents, categories = _varying_columns(df, ids)
    results = {
        "spearman": spearman(df, list(extents)).withColumnRenamed("r", "association")
    }
    if categories:
        results["cramers_v"] = _corrected_cramers_v(df, categories, extents)
    return union_tagged(results, "method").select(
        least("column_a", "column_b").alias("column_a"),
        greatest("column_a", "column_b").alias("column_b"),
        "method",
        "n",
        "association",
    )


def associations(
    df: DataFrame, measures: Sequence[str], categories: Sequence[str]
) -> DataFrame:
    """Compute the association ``strength`` of each column pair.

    The ``method`` is Pearson's r for two measures, the correlation ratio for a category and a
    measure, or Cramer's V for two categories. Categories may have any cardinality.
    """
    pearson = corr_matrix(df, measures).where("column_a < column_b")
    results = {"pearson": pearson.withColumnRenamed("r", "strength")}
    if categories:
        results["correlation_ratio"] = _correlation_ratios(df, measures, categories)
    if len(categories) > 1:
        results["cramers_v"] = _cramers_v(df, categories)
    return union_tagged(results, "method")


def _varying_columns(
    df: DataFrame, ids: Sequence[str]
) -> tuple[dict[str, tuple], list[str]]:
    """Return (min, max) per non-constant numeric column, and the categorical column names."""
    numeric_cols, text_cols = (
        columns_of_type(df, kind, exclude=ids) for kind in ("number", "text")
    )
    min_max = array_sql(
        f"array(min({finite_sql(col)}), max({finite_sql(col)}))" for col in numeric_cols
    )
    sketches = array_sql(f"approx_count_distinct({quote(col)})" for col in text_cols)
    # Aggregate separately, as the sketches would prevent code generation for the min/max query.
    extents, estimates = (
        df.selectExpr(expr, "count(*)").first()[0] for expr in (min_max, sketches)
    )
    # Prefilter to avoid exact distinct counts on free text. At such low cardinality, the sketch
    # never overestimates by a factor of two.
    text_cols = [
        col
        for col, estimate in zip(text_cols, estimates)
        if estimate <= 2 * MAX_CATEGORY_VALUES
    ]
    exact_counts_sql = array_sql(f"count(DISTINCT {quote(col)})" for col in text_cols)
    counts = df.selectExpr(exact_counts_sql).first()[0] if text_cols else []
    return (
        {
            col: (low, high)
            for col, (low, high) in zip(numeric_cols, extents)
            if low != high
        },
        [
            col
            for col, count in zip(text_cols, counts)
            if 2 <= count <= MAX_CATEGORY_VALUES
        ],
    )


def _corrected_cramers_v(
    df: DataFrame, categories: Sequence[str], extents: Mapping[str, tuple]
) -> DataFrame:
    """Compute bias-corrected Cramer's V of each category with later categories and all measures.

    Uses a single scan and relies on the contingency tables being small.
    """
    # Truncate the hash to 53 bits so that a double represents it exactly.
    hashes = [
        f"IF({col} IS NULL, NULL, xxhash64({col}) >>> 11)"
        for col in map(quote, categories)
    ]
    columns = enumerate([*hashes, *map(quote, extents)])
    values = df.selectExpr(*(f"{expr} AS _value{i}" for i, expr in columns))
    count_cells = partial(_contingency_tables, len(categories), list(extents.values()))
    schema = "i int, j int, x double, y double, rows bigint"
    cells = (
        reduce_chunks(values, (), values.columns, count_cells, schema)
        .groupBy("i", "j", "x", "y")
        .agg(F.sum("rows").alias("rows"))
    )
    proportions = {
        f"of_{axis}": try_divide(
            "rows", F.sum("rows").over(Window.partitionBy("i", "j", axis))
        )
        for axis in "xy"
    }
    agg_exprs = "sum(rows) AS n", "rint(sum(of_x)) AS r", "rint(sum(of_y)) AS k"
    numerator = "greatest((phi_squared * (n - 1) - (r - 1) * (k - 1)), 0)"
    names = [*categories, *extents]
    return (
        cells.repartition("i", "j")
        .withColumns(proportions)
        .groupBy("i", "j")
        .agg(F.expr("sum(of_x * of_y) - 1 AS phi_squared"), *map(F.expr, agg_exprs))
        .selectExpr(
            f"{column_name_sql(names, 'i')} AS column_a",
            f"{column_name_sql(names, 'j')} AS column_b",
            "n",
            f"sqrt(try_divide({numerator}, least((r - 1) * (n - r), (k - 1) * (n - k))))"
            " AS association",
        )
    )


def _contingency_tables(
    n_categories: int, extents: Sequence[tuple], values: np.ndarray
) -> dict[str, np.ndarray]:
    """Cross-tabulate a chunk by the levels ``x`` and ``y`` of each category ``i`` and later column
    ``j``. Missing values have the level NaN, and their cells have a count of zero.
    """
    columns = list(values.T[:n_categories])
    for measure, (low, high) in zip(values.T[n_categories:], extents):
        bins = np.floor(np.fmax(MEASURE_BINS * (measure - low) / (high - low), 0))
        columns.append(
            np.where(np.isnan(measure), np.nan, bins.clip(max=MEASURE_BINS - 1))
        )
    levels = [np.unique(column) for column in columns]
    codes = [uniques.searchsorted(column) for uniques, column in zip(levels, columns)]

    cells = [np.empty((5, 0))]
    for i in range(n_categories):
        for j in range(i + 1, len(columns)):
            counts = np.bincount(codes[i] * len(levels[j]) + codes[j])
            (observed,) = counts.nonzero()
            x = levels[i][observed // len(levels[j])]
            y = levels[j][observed % len(levels[j])]
            cells.append(
                np.broadcast_arrays(i, j, x, y, counts[observed] * ~np.isnan(x + y))
            )
    return dict(zip(("i", "j", "x", "y", "rows"), np.hstack(cells)))


def _correlation_ratios(
    df: DataFrame, measures: Sequence[str], categories: Sequence[str]
) -> DataFrame:
    labels = array_sql(f"string({quote(col)})" for col in categories)
    exploded = df.selectExpr(
        *map(quote, measures), f"posexplode({labels}) AS (_category, _label)"
    )
    moments = group_moments(exploded, "_label", measures, ["_category"])
    return variance_components(moments, ["_category"]).selectExpr(
        f"{column_name_sql(categories, '_category')} AS column_a",
        "outcome AS column_b",
        "n",
        "sqrt(try_divide(between_squares, between_squares + within_squares)) AS strength",
    )


def _cramers_v(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    pairs = array_sql(
        f"""named_struct('column_a', {literal(a)}, 'column_b', {literal(b)},
            'x', string({quote(a)}), 'y', string({quote(b)}))"""
        for a, b in combinations(categories, 2)
    )
    keys = ["column_a", "column_b"]
    cells = materialize(
        df.selectExpr(f"inline({pairs})").dropna().groupBy(*keys, "x", "y").count()
    )
    contingency = cells
    for axis in "xy":
        marginals = cells.groupBy(*keys, axis).agg(F.sum("count").alias(f"n_{axis}"))
        contingency = join_summary(contingency, marginals, [*keys, axis])
    phi_squared = "greatest(sum(count / n_x * count / n_y) - 1, 0)"
    dof = "rint(least(sum(count / n_x), sum(count / n_y))) - 1"
    strength = F.expr(f"sqrt(try_divide({phi_squared}, {dof})) AS strength")
    return contingency.groupBy(*keys).agg(F.sum("count").alias("n"), strength)

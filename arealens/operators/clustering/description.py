"""Summary statistics and text descriptions of clusters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr

from arealens.functions.labels import plurality_label
from arealens.functions.sql import literal, quote
from arealens.operators.distributions import box_stats
from arealens.operators.order_statistics import quantile_edges
from arealens.operators.reshape import melt_numbered
from arealens.operators.summaries import group_means, medians
from arealens.runtime.lookups import join_groups, materialize

# Relative tolerance, so rounding error never puts a constant column's mean above its median.
_EPSILON = 1e-12


class Trait(NamedTuple):
    """Labels for whether a cluster's mean of ``column`` is above its group's median."""

    column: str
    above: str
    otherwise: str


def describe_clusters(
    df: DataFrame,
    cols: Sequence[str],
    traits: Sequence[Trait],
    shares: Mapping[str, str],
    by: Sequence[str] = (),
    label_col: str = "cluster_id",
    plurality_prefix: str = "majority ",
) -> DataFrame:
    """Return each cluster's ``n_rows``, means of ``cols`` and ``shares``, and ``description``.

    ``shares`` maps category names to columns. The description has one phrase per trait, followed by
    ``plurality_prefix`` and the name of the category with the largest mean share.
    """
    means = group_means(df, [*cols, *shares.values()], [*by, label_col])
    group_medians = medians(df, [trait.column for trait in traits], by)
    return _with_description(means, group_medians, traits, shares, by, plurality_prefix)


def cluster_composition(
    df: DataFrame,
    shares: Sequence[str],
    by: Sequence[str] = (),
    label_col: str = "cluster_id",
) -> DataFrame:
    """Compute box plot statistics and the unweighted mean per cluster and ``share_name``."""
    return box_stats(df, shares, [*by, label_col]).withColumnRenamed(
        "column_name", "share_name"
    )


def profile_clusters(
    df: DataFrame,
    features: Sequence[str],
    traits: Sequence[Trait],
    shares: Mapping[str, str],
    by: Sequence[str] = (),
    label_col: str = "cluster_id",
    plurality_prefix: str = "majority ",
) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`describe_clusters` and :func:`cluster_composition` with shared scans.

    The ``traits`` columns must be among ``features``, which must have no missing values.
    """
    cols = [*features, *shares.values()]
    keys = [*by, label_col]
    # Features need the median of the whole group, while shares need quartiles per cluster.
    quantile_key = expr(f"IF(_column < {len(features)}, NULL, {quote(label_col)})")
    values = melt_numbered(df, keys, cols).withColumn(label_col, quantile_key)
    quartiles = quantile_edges(values, "value", [0.25, 0.5, 0.75], [*keys, "_column"])
    quartile_exprs = (f"quantiles[{i}] AS q{25 * (i + 1)}" for i in range(3))
    quartiles = materialize(quartiles.selectExpr(*keys, "_column", *quartile_exprs))
    stats = materialize(box_stats(df, cols, keys, quartiles))

    means = (
        f"max(IF(column_name = {literal(x)}, mean, NULL)) AS {quote(x)}" for x in cols
    )
    means = stats.groupBy(*keys).agg(F.max("n").alias("n_rows"), *map(expr, means))
    median_exprs = (
        expr(f"max(IF(_column = {i}, q50, NULL))").alias(f"{name}_median")
        for i, name in enumerate(features)
    )
    group_medians = quartiles.groupBy(*by).agg(*median_exprs)
    descriptions = _with_description(
        means, group_medians, traits, shares, by, plurality_prefix
    )
    composition = stats.where(col("column_name").isin(*shares.values()))
    return descriptions, composition.withColumnRenamed("column_name", "share_name")


def _with_description(
    means: DataFrame,
    group_medians: DataFrame,
    traits: Sequence[Trait],
    shares: Mapping[str, str],
    by: Sequence[str],
    plurality_prefix: str,
) -> DataFrame:
    phrases = []
    for trait in traits:
        median = quote(f"{trait.column}_median")
        is_above = f"{quote(trait.column)} > {median} + {_EPSILON} * abs({median})"
        phrases.append(
            expr(f"IF({is_above}, {literal(trait.above)}, {literal(trait.otherwise)})")
        )
    description = concat_ws(
        ", ", *phrases, plurality_label(shares, prefix=plurality_prefix)
    )
    return join_groups(means, group_medians, by, "left").select(
        *map(quote, means.columns), description.alias("description")
    )

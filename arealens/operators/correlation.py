"""Pearson correlations on pairwise-complete rows.

Thirty columns produce 465 pairs, each with its own set of complete rows. Built-in aggregates
process each pair separately, whereas four matrix products per chunk cover all pairs many times
faster. Spark then merges the per-chunk moments.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arealens.functions.sql import quote
from arealens.operators.reshape import (
    column_name_sql,
    with_empty_partials,
    with_overall_rows,
)
from arealens.runtime.tasks import reduce_chunks

_MOMENTS_SCHEMA = (
    "i int, j int, n bigint, x double, y double, xx double, yy double, xy double"
)
_TASKS_PER_BLOCK = 1_000


def pearson_sql(covariance: str, x_variance: str, y_variance: str) -> str:
    """Build a SQL expression for the Pearson correlation.

    It is null for a constant column, where Spark's ``corr`` fails in ANSI mode.
    """
    denominator = f"(sqrt({x_variance}) * sqrt({y_variance}))"
    return f"IF({denominator} > 0, greatest(least(({covariance}) / {denominator}, 1), -1), NULL)"


def corr_matrix(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), overall: bool = False
) -> DataFrame:
    """Compute the correlation ``r`` per group and ordered pair ``column_a``, ``column_b``.

    ``n`` counts the rows with both values. With ``overall``, the last key is also rolled up into
    rows where it is null. If it is the only key, those rows are returned even for empty input.
    """
    partials = reduce_chunks(df, by, cols, _compute_pair_moments, _MOMENTS_SCHEMA)
    return corr_from_pair_moments(
        merge_pair_moments(partials, len(cols), by, overall), cols, by
    )


def merge_pair_moments(
    partials: DataFrame, n_columns: int, by: Sequence[str] = (), overall: bool = False
) -> DataFrame:
    """Merge partial moments of the columns ``i`` <= ``j`` into one row per group and pair.

    The moments are ``n``, the means ``x`` and ``y``, and the centred sums ``xx``, ``yy``, ``xy``.
    """
    keys = [*by, "i", "j"]
    # Merge in two stages to keep window partitions small regardless of the number of partials.
    blocks = partials.selectExpr(
        "*", f"spark_partition_id() div {_TASKS_PER_BLOCK} AS block"
    )
    blocks = _merge_partial_moments(blocks, [*keys, "block"])
    if overall and len(by) == 1:
        pair_exprs = f"int(id div {n_columns}) AS i", f"int(id % {n_columns}) AS j"
        blocks = with_empty_partials(
            blocks, n_columns**2, *pair_exprs, "0L AS n"
        ).where("i <= j")
    return _merge_partial_moments(
        with_overall_rows(blocks, by[-1]) if overall else blocks, keys
    )


def corr_from_pair_moments(
    moments: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`corr_matrix` from the output of :func:`merge_pair_moments`."""
    symmetric_pairs = "explode(array_distinct(array(array(i, j), array(j, i)))) AS pair"
    return moments.selectExpr("*", symmetric_pairs).selectExpr(
        *by,
        f"{column_name_sql(cols, 'pair[0]')} AS column_a",
        f"{column_name_sql(cols, 'pair[1]')} AS column_b",
        "n",
        f"{pearson_sql('xy', 'xx', 'yy')} AS r",
    )


def mean_abs_corr(correlations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate a :func:`corr_matrix` to ``n_defined`` pairs and their ``mean_abs_r``.

    The mean is null if any pair is undefined, so groups are never compared on different pairs.
    """
    off_diagonal = "FILTER (WHERE column_a < column_b)"
    return correlations.groupBy(*by).agg(
        expr(f"int(count(r) {off_diagonal}) AS n_defined"),
        expr(
            f"IF(count(r) {off_diagonal} = count(*) {off_diagonal}, "
            f"avg(abs(r)) {off_diagonal}, NULL) AS mean_abs_r"
        ),
    )


def _merge_partial_moments(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge moments by key, correcting the centred sums for differences between partial means."""
    window = f"OVER (PARTITION BY {', '.join(map(quote, keys))})"
    mean_exprs = [
        f"IF(min({side}) {window} < max({side}) {window}, sum(n * {side}) {window} / sum(n) {window}, "
        f"{side}) AS common_{side}"
        for side in "xy"
    ]
    agg_exprs = ["sum(n) AS n", "max(common_x) AS x", "max(common_y) AS y"] + [
        f"sum({a}{b} + n * ({a} - common_{a}) * ({b} - common_{b})) AS {a}{b}"
        for a, b in ("xx", "yy", "xy")
    ]
    return (
        partials.withColumns({side: expr(f"IF(n > 0, {side}, NULL)") for side in "xy"})
        .selectExpr("*", *mean_exprs)
        .groupBy(*keys)
        .agg(*map(expr, agg_exprs))
    )


def _compute_pair_moments(values: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the count, means and centred sums of squares and products for each pair i <= j."""
    is_valid = ~np.isnan(values)
    origin = values[is_valid.argmax(axis=0), range(values.shape[1])]
    shifted = np.where(is_valid, values - origin, 0)
    weights = is_valid.astype(float)
    # Entry [i, j] of each matrix describes column i over the rows where column j is also present.
    n = weights.T @ weights
    sums = shifted.T @ weights
    raw_squares = (shifted**2).T @ weights
    offsets = sums / n.clip(1)
    means = origin[:, None] + offsets
    squares = raw_squares - sums * offsets
    products = shifted.T @ shifted - sums * offsets.T

    # Recompute pairs whose values cluster far from the origin to avoid catastrophic cancellation.
    for i, j in np.argwhere(squares < 1e-3 * raw_squares):
        pair = values[:, [i, j]][is_valid[:, i] & is_valid[:, j]]
        centre = pair[0] + (pair - pair[0]).mean(axis=0)
        x, y = (pair - centre).T
        means[i, j], squares[i, j] = centre[0], x @ x
        products[i, j] = products[j, i] = x @ y

    i, j = np.triu_indices(len(n))
    moments = {"x": means, "y": means.T, "xx": squares, "yy": squares.T, "xy": products}
    return {"i": i, "j": j, "n": n[i, j]} | {
        name: m[i, j] for name, m in moments.items()
    }

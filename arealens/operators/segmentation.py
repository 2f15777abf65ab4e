"""Segmentation of each group's rows into quantile bins, tiers and quadrants."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from arealens.functions.labels import label_at_index
from arealens.functions.numeric import is_finite_sql
from arealens.functions.sql import quote
from arealens.operators.cleaning import complete_cases
from arealens.operators.order_statistics import quantile_edges, quantile_position
from arealens.operators.ranking import split_by_rank
from arealens.operators.scaling import zscore
from arealens.operators.summaries import medians
from arealens.runtime.expressions import with_pushdown_barrier
from arealens.runtime.lookups import join_summary, materialize

TIERS = ("Low", "Medium", "High")
QUADRANTS = ("both_high", "y_high", "x_high", "neither_high")


def bin_edges(
    df: DataFrame, col: str, n_bins: int, by: Sequence[str] = (), exact: bool = True
) -> DataFrame:
    """Compute the ``n_bins + 1`` equal-frequency bin edges, flagging duplicates in ``repeated``."""
    probs = [Fraction(i, n_bins) for i in range(n_bins + 1)]
    return materialize(
        quantile_edges(df, col, probs, by, exact).selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles AS edges",
            "size(array_distinct(quantiles)) < size(quantiles) AS repeated",
        )
    )


def bin_number(col: str, n_bins: int) -> Column:
    """Return a value's 1-based bin number from its group's ``edges``. Upper edges are inclusive."""
    above_edge_exprs = (
        f"int({quote(col)} > get(edges, {i}))" for i in range(1, n_bins)
    )
    return expr(
        f"IF({is_finite_sql(col)}, {' + '.join(['1', *above_edge_exprs])}, NULL)"
    )


def quantile_bins(
    df: DataFrame,
    col: str,
    labels: Sequence[str],
    by: Sequence[str] = (),
    edges: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Add ``bin_no`` and ``bin_label`` based on the quantiles of each group.

    Unlike ``ntile``, this keeps equal values in the same bin, so duplicate edges leave bins empty.
    With ``strict``, they raise an error. Pass ``edges`` from :func:`bin_edges` to reuse them.
    """
    edges = bin_edges(df, col, len(labels), by) if edges is None else edges
    if strict and (repeated := edges.where("repeated").take(1)):
        raise ValueError(f"Quantile edges of {col} repeat: {repeated[0].asDict()}")
    bin_no = bin_number(col, len(labels)).alias("bin_no")
    binned = join_summary(df, edges, by, "left").select(*map(quote, df.columns), bin_no)
    return with_pushdown_barrier(binned, "bin_no").withColumn(
        "bin_label", label_at_index("bin_no", labels)
    )


def tier_ends(n_tiers: int) -> list[str]:
    """Return SQL for the end position of all but the top tier, for ``ranking.split_by_rank``."""
    return [quantile_position(Fraction(i, n_tiers)) for i in range(1, n_tiers)]


def rank_tiers(
    df: DataFrame,
    col: str,
    id_col: str,
    by: Sequence[str] = (),
    labels: Sequence[str] = TIERS,
) -> DataFrame:
    """Add ``tier`` based on rank quantiles, breaking ties by ``id_col``."""
    return (
        split_by_rank(df, col, id_col, tier_ends(len(labels)), by)
        .withColumn("tier", label_at_index("part_no", labels))
        .drop("part_no", "n")
    )


def composite_index(
    df: DataFrame,
    cols: Sequence[str],
    id_col: str,
    by: Sequence[str] = (),
    labels: Sequence[str] = TIERS,
) -> DataFrame:
    """Keep rows complete in ``cols`` and add z-scores, their sum as ``index``, and its ``tier``."""
    zscore_sum = expr(" + ".join(quote(f"{col}_std") for col in cols))
    indexed = zscore(complete_cases(df, cols), cols, by).withColumn("index", zscore_sum)
    return rank_tiers(indexed, "index", id_col, by, labels)


def quadrant_shares(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    median_by: Sequence[str] = (),
    labels: Sequence[str] = QUADRANTS,
    precomputed_medians: DataFrame | None = None,
) -> DataFrame:
    """Count each group's rows in the four quadrants defined by the medians of ``x`` and ``y``.

    High means strictly above the median. Each median uses all values of its own column, grouped
    by ``median_by`` (a subset of ``by``), but only rows with both values are counted. ``labels``
    follow the order of ``QUADRANTS``. Pass ``precomputed_medians`` to reuse both medians.

    Returns ``quadrant``, ``n_rows``, ``pct``, ``x_median`` and ``y_median``, including empty
    quadrants.
    """
    medians_df = (precomputed_medians or medians(df, [x, y], median_by)).toDF(
        *median_by, "x_median", "y_median"
    )
    high_x = f"({quote(x)} > x_median)"
    high_y = f"({quote(y)} > y_median)"
    conditions = [
        f"{high_x} AND {high_y}",
        f"NOT {high_x} AND {high_y}",
        f"{high_x} AND NOT {high_y}",
        f"NOT {high_x} AND NOT {high_y}",
    ]
    keys = [*by, "x_median", "y_median"]
    return (
        join_summary(complete_cases(df, [x, y]), medians_df, median_by)
        .groupBy(*keys)
        .agg(
            count("*").alias("_total"),
            *(
                expr(f"count_if({condition}) AS {quote(label)}")
                for label, condition in zip(labels, conditions)
            ),
        )
        .unpivot([*keys, "_total"], list(map(quote, labels)), "quadrant", "n_rows")
        .selectExpr(
            *by,
            "quadrant",
            "n_rows",
            "100 * n_rows / _total AS pct",
            "x_median",
            "y_median",
        )
    )

"""Unions, rollups and conversions between wide and long formats."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, grouping, lit

from arealens.functions.numeric import finite_sql
from arealens.functions.sql import array_sql, literal, quote


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by name, storing each one's key in ``tag_col``. Missing columns are null."""
    tagged = [df.withColumn(tag_col, lit(key)) for key, df in dfs.items()]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def roll_up(
    partials: DataFrame, by: Sequence[str], overall: str, *merge_aggs: Column
) -> DataFrame:
    """Merge partial aggregates per group and add subtotals across the ``overall`` key.

    Subtotal rows have a null in that column, so input rows with a null key contribute only to
    the subtotals.
    """
    grouping_sets = [list(by), [key for key in by if key != overall]]
    totals = partials.groupingSets(grouping_sets, *by).agg(
        grouping(overall).alias("_pooled"), *merge_aggs
    )
    return totals.where(f"_pooled = 1 OR {quote(overall)} IS NOT NULL").drop("_pooled")


def with_overall_rows(partials: DataFrame, key: str) -> DataFrame:
    """Add a null-key copy of each row whose ``key`` is not null.

    This produces the same groups as :func:`roll_up`, for merges that take multiple steps.
    """
    return partials.withColumn(
        key, expr(f"explode(array_distinct(array({quote(key)}, NULL)))")
    )


def with_empty_partials(partials: DataFrame, n_rows: int, *exprs: str) -> DataFrame:
    """Append empty partial aggregates so that an empty input still produces overall rows.

    ``exprs`` are SQL expressions over ``id``, which ranges from 0 to ``n_rows - 1``. All other
    columns are null.
    """
    empty_partials = partials.sparkSession.range(n_rows, numPartitions=1).selectExpr(
        *exprs
    )
    return partials.unionByName(empty_partials, allowMissingColumns=True)


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    cols: Sequence[str],
    name: str = "column_name",
) -> DataFrame:
    """Unpivot ``cols`` to ``id_cols``, ``name`` and ``value``, keeping missing values as null."""
    return restore_column_names(melt_numbered(df, id_cols, cols), cols, name)


def melt_numbered(
    df: DataFrame, id_cols: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Unpivot like :func:`melt`, with an index in ``_column``, a much cheaper key than the name."""
    long_df = df.selectExpr(
        *map(quote, id_cols), f"posexplode({doubles_sql(cols)}) AS (_column, _value)"
    )
    return long_df.selectExpr("* EXCEPT (_value)", f"{finite_sql('_value')} AS value")


def restore_column_names(
    df: DataFrame, cols: Sequence[str], name: str = "column_name"
) -> DataFrame:
    """Replace the ``_column`` index from :func:`melt_numbered` with the column name."""
    name_expr = f"{column_name_sql(cols, '_column')} AS {quote(name)}"
    return df.selectExpr(
        *(name_expr if col == "_column" else quote(col) for col in df.columns)
    )


def doubles_sql(cols: Sequence[str]) -> str:
    """Return SQL that combines numeric columns into an array of doubles."""
    return f"CAST({array_sql(map(quote, cols))} AS ARRAY<DOUBLE>)"


def column_name_sql(cols: Sequence[str], index_expr: str) -> str:
    """Return SQL that looks up a column name by its zero-based index in ``cols``."""
    return f"string({array_sql(map(literal, cols))}[{index_expr}])"


def to_wide(
    df: DataFrame,
    row_keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    labels: Sequence | None = None,
) -> DataFrame:
    """Pivot a long table to one column per label. Passing ``labels`` avoids an extra scan."""
    pivoted = df.groupBy(*row_keys).pivot(
        pivot_col, None if labels is None else list(labels)
    )
    return pivoted.agg(F.max(value_col))

"""Descriptive statistics for columns of any type.

Exact distinct counts and modes come from a value frequency table. It is keyed by column and value,
so it is evenly partitioned, and frequent values are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from arealens.functions.numeric import is_finite_sql
from arealens.functions.sql import array_sql, literal, quote
from arealens.operators.cleaning import (
    columns_of_type,
    is_complete_sql,
    nullify_non_finite,
)
from arealens.operators.reshape import (
    doubles_sql,
    melt_numbered,
    column_name_sql,
    restore_column_names,
)
from arealens.operators.summaries import describe, aggregate_columns, value_moments


def column_diagnostics(df: DataFrame) -> DataFrame:
    """Return each column's ``column_no``, ``data_type``, ``n_null`` and ``n_non_null``."""
    dtypes = [dtype.removesuffix("_ntz") for _, dtype in df.dtypes]
    counts = array_sql(f"count_if({is_complete_sql(df, [col])})" for col in df.columns)
    return (
        df.selectExpr("count(*) AS total", f"{counts} AS counts")
        .selectExpr("total", "posexplode(counts) AS (place, n_non_null)")
        .selectExpr(
            f"{column_name_sql(df.columns, 'place')} AS column_name",
            "place + 1 AS column_no",
            f"{column_name_sql(dtypes, 'place')} AS data_type",
            "total - n_non_null AS n_null",
            "n_non_null",
        )
    )


def value_frequencies(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count ``n_rows`` per column and value. Floats go in ``number``, other types in ``text``."""
    cols = df.columns if cols is None else cols
    all_float_cols = columns_of_type(df, "float")
    float_cols = [c for c in cols if c in all_float_cols]
    other_cols = [c for c in cols if c not in all_float_cols]
    text_array = f"CAST({array_sql(f'string({quote(col)})' for col in other_cols)} AS ARRAY<STRING>)"

    def count_values(
        names: Sequence[str], values: str, value_col: str, predicate: str
    ) -> DataFrame:
        exploded = df.selectExpr(f"posexplode({values}) AS (place, {value_col})").where(
            predicate
        )
        counts = exploded.groupBy("place", value_col).count()
        return counts.selectExpr(
            f"{column_name_sql(names, 'place')} AS column_name",
            value_col,
            "count AS n_rows",
        )

    float_counts = count_values(
        float_cols, doubles_sql(float_cols), "number", is_finite_sql("number")
    )
    text_counts = count_values(other_cols, text_array, "text", "text IS NOT NULL")
    return float_counts.unionByName(text_counts, allowMissingColumns=True)


def column_overview(df: DataFrame) -> DataFrame:
    """Extend :func:`column_diagnostics` with the exact ``n_unique``, ``missing_pct``, and the
    ``mean`` and sample ``std`` of floating-point columns.
    """
    float_cols = columns_of_type(df, "float")
    moments = value_moments(melt_numbered(df, (), float_cols), ["_column"])
    moments = restore_column_names(moments.select("_column", "mean", "std"), float_cols)
    distinct_counts = value_frequencies(df).groupBy("column_name").count()
    return (
        column_diagnostics(df)
        .join(distinct_counts, "column_name", "left")
        .join(moments, "column_name", "left")
        .selectExpr(
            "* EXCEPT (count, mean, std)",
            "coalesce(count, 0) AS n_unique",
            "try_divide(100 * n_null, n_null + n_non_null) AS missing_pct",
            "mean",
            "std",
        )
    )


def describe_all(
    df: DataFrame,
    measures: Sequence[str] | None = None,
    frequencies: DataFrame | None = None,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return one row per column with ``n``, ``missing_rate`` and type-specific statistics.

    Text columns get ``n_unique``, ``top_value`` (the smallest on ties) and ``top_freq``, as do all
    other columns in ``frequencies`` if provided. ``measures`` (by default all numeric columns) get
    the statistics from ``summaries.describe``. Temporal columns get ``earliest`` and ``latest``.
    """
    measures = columns_of_type(df, "number") if measures is None else measures
    frequency_cols = columns_of_type(df, "text") if frequencies is None else df.columns
    frequencies = (
        value_frequencies(df, frequency_cols) if frequencies is None else frequencies
    )
    modes = frequencies.groupBy("column_name").agg(
        expr("count(*) AS n_distinct"),
        expr("min(struct(-n_rows, text, number)) AS top"),
        expr("max(n_rows) AS top_freq"),
    )
    time_exprs = {col: quote(col) for col in columns_of_type(df, "time")}
    timestamp = "CAST({0} AS TIMESTAMP_NTZ)"
    time_ranges = aggregate_columns(
        df, time_exprs, {"earliest": f"min({timestamp})", "latest": f"max({timestamp})"}
    )
    has_frequencies = (
        f"column_name IN ({', '.join(['NULL', *map(literal, frequency_cols)])})"
    )
    return (
        column_diagnostics(df)
        .join(modes, "column_name", "left")
        .join(
            describe(df, measures, known=known).drop("n", "missing_pct"),
            "column_name",
            "left",
        )
        .join(time_ranges, "column_name", "left")
        .selectExpr(
            "column_name",
            "data_type",
            "n_non_null AS n",
            "try_divide(n_null, n_null + n_non_null) AS missing_rate",
            f"IF({has_frequencies}, coalesce(n_distinct, 0), NULL) AS n_unique",
            "coalesce(top.text, string(top.number)) AS top_value",
            "top_freq",
            *(
                "mean",
                "std",
                "min_value",
                "q25",
                "q50",
                "q75",
                "max_value",
                "earliest",
                "latest",
            ),
        )
    )


def repeated_rows(df: DataFrame, id_col: str | None = None) -> DataFrame:
    """Find groups of duplicate rows, with each group's size in ``n_copies``. ``id_col`` is excluded
    from the comparison, and its range in each group is returned as ``first_id`` and ``last_id``.
    """
    id_range_aggs = (
        [F.min(id_col).alias("first_id"), F.max(id_col).alias("last_id")]
        if id_col
        else []
    )
    return (
        nullify_non_finite(df)
        .groupBy(*(quote(col) for col in df.columns if col != id_col))
        .agg(*id_range_aggs, count("*").alias("n_copies"))
        .where("n_copies > 1")
    )

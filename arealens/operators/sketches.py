"""Single-pass, sketch-based estimates for tables too large to profile exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from arealens.functions.numeric import finite_sql
from arealens.functions.sql import array_sql, quote
from arealens.operators.cleaning import nullify_non_finite
from arealens.operators.reshape import column_name_sql, roll_up, with_empty_partials
from arealens.operators.summaries import aggregate_columns

# These sizes give a rank error of about 0.1% and a standard error of about 0.8% of the count.
QUANTILE_SKETCH_K = 2_048
DISTINCT_SKETCH_BITS = 14


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], percentiles: Sequence[int], group_col: str
) -> DataFrame:
    """Return an ``estimate`` per column and ``pct_level``, with the exact value count ``n``.

    Results are per ``group_col``, plus overall rows with a null key. The overall rows merge the
    per-group sketches to avoid a second scan.
    """
    agg_templates = {
        "n": "count({0})",
        "sketch": f"kll_sketch_agg_double({{0}}, {QUANTILE_SKETCH_K})",
    }
    sketches = aggregate_columns(
        df, {col: finite_sql(col) for col in cols}, agg_templates, [group_col]
    ).where("n > 0")
    merged_sketch = f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_K})"
    ranks = array_sql(f"{percentile / 100}D" for percentile in percentiles)
    estimates = expr(
        f"kll_sketch_get_quantile_double({merged_sketch}, {ranks}) AS estimates"
    )
    return (
        roll_up(
            sketches,
            [group_col, "column_name"],
            group_col,
            F.sum("n").alias("n"),
            estimates,
        )
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .selectExpr(
            group_col,
            "column_name",
            f"{array_sql(map(str, percentiles))}[place] AS pct_level",
            "n",
            "estimate",
        )
    )


def approx_distinct(df: DataFrame, group_col: str) -> DataFrame:
    """Return each column's exact ``n_non_null`` and estimated ``n_unique``, by group and overall."""
    hashes = {
        col: f"IF({quote(col)} IS NULL, NULL, xxhash64({quote(col)}))"
        for col in df.columns
    }
    agg_templates = {
        "n": "count({0})",
        "sketch": f"hll_sketch_agg({{0}}, {DISTINCT_SKETCH_BITS})",
    }
    sketches = aggregate_columns(
        nullify_non_finite(df), hashes, agg_templates, [group_col]
    )
    name_expr = f"{column_name_sql(df.columns, 'int(id)')} AS column_name"
    return roll_up(
        with_empty_partials(sketches, len(df.columns), name_expr, "0L AS n"),
        [group_col, "column_name"],
        group_col,
        expr("sum(n) AS n_non_null"),
        expr("least(hll_sketch_estimate(hll_union_agg(sketch)), sum(n)) AS n_unique"),
    )

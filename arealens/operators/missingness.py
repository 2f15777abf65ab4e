"""Audit and impute missing values.

Convert text placeholders to null first with ``cleaning.nullify_sentinels``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from arealens.functions.numeric import equal_width_bin_sql, finite_sql
from arealens.functions.sql import array_sql, literal, quote
from arealens.operators.cleaning import columns_of_type, replace_columns
from arealens.operators.reshape import column_name_sql
from arealens.operators.summaries import medians, aggregate_columns
from arealens.runtime.lookups import join_summary

_BITS_PER_WORD = 31


def missing_summary(
    df: DataFrame, only_missing: bool = True, top: int | None = None
) -> DataFrame:
    """Rank columns by their number of missing values, breaking ties by name.

    Returns ``sort_no``, ``total_rows``, ``n_missing``, ``pct_missing`` and ``n_non_null`` per
    column. ``top`` limits the result to that many columns with the most missing values.
    """
    summary = summarize_missing_counts(df.agg(*missing_count_aggs(df)), df.columns)
    summary = summary.where("n_missing > 0") if only_missing else summary
    return summary if top is None else summary.where(f"sort_no <= {top}")


def missing_count_aggs(df: DataFrame) -> list[Column]:
    """Return the aggregates for :func:`missing_summary`, for a job to add to an existing scan."""
    present_counts = (
        f"count_if({flag} = 0) AS _present{i}"
        for i, flag in enumerate(_missing_indicator_exprs(df).values())
    )
    return [expr("count(*) AS n_rows"), *map(expr, present_counts)]


def summarize_missing_counts(counts: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sum :func:`missing_count_aggs` across groups into a summary of all the table's ``cols``."""
    entries = array_sql(
        f"named_struct('n_non_null', coalesce(sum(_present{i}), 0), 'column_name', {literal(col)})"
        for i, col in enumerate(cols)
    )
    totals = (
        "coalesce(sum(n_rows), 0) AS total_rows",
        f"sort_array({entries}) AS ranked",
    )
    return (
        counts.selectExpr(*totals)
        .selectExpr("total_rows", "posexplode(ranked) AS (place, entry)")
        .selectExpr(
            "entry.column_name",
            "place + 1 AS sort_no",
            "total_rows",
            "total_rows - entry.n_non_null AS n_missing",
            "try_divide(100 * n_missing, total_rows) AS pct_missing",
            "entry.n_non_null",
        )
    )


def missing_matrix(df: DataFrame, ids: Sequence[str] = ()) -> DataFrame:
    """Replace every value outside the ``ids`` columns with 1 if it is missing, else 0."""
    return replace_columns(
        df,
        {
            col: flag
            for col, flag in _missing_indicator_exprs(df).items()
            if col not in ids
        },
    )


def missing_bands(df: DataFrame, id_col: str, n_bands: int = 100) -> DataFrame:
    """Downsample :func:`missing_matrix` for plotting by grouping ids into equal-width bins.

    Returns ``n_rows`` and ``missing_rate`` for each column and bin (``band``).
    """
    numeric_id = f"double({quote(id_col)})"
    id_range = df.selectExpr(
        f"min({numeric_id}) AS _low", f"max({numeric_id}) AS _high"
    )
    band = f"{equal_width_bin_sql(numeric_id, '_low', '_high', n_bands)} AS _band"
    missing_flags = {
        col: flag for col, flag in _missing_indicator_exprs(df).items() if col != id_col
    }
    stats = {"n_rows": "count(*)", "missing_rate": "sum({0}) / count(*)"}
    rates = aggregate_columns(
        join_summary(df, id_range, ()).selectExpr("*", band),
        missing_flags,
        stats,
        ["_band"],
    )
    return rates.withColumnRenamed("_band", "band")


def missing_corr(df: DataFrame) -> DataFrame:
    """Compute the nullity correlation ``r`` for each ordered pair of columns.

    ``n_both`` counts the rows where both are missing. ``r`` is null if either column is never or
    always missing.

    Rows are first grouped by their missingness bitmask, and each bitmask is exploded once per
    missing column, so the cost scales with the missing values rather than with all column pairs.
    """
    cols = df.columns
    mask_words = [
        " | ".join(f"shiftleft({flag}, {bit})" for bit, flag in enumerate(word_flags))
        for word_flags in batched(_missing_indicator_exprs(df).values(), _BITS_PER_WORD)
    ]
    patterns = df.groupBy(expr(f"{array_sql(mask_words)} AS words")).count()
    missing_bit = f"bit_get(words[int({{0}} div {_BITS_PER_WORD})], pmod({{0}}, {_BITS_PER_WORD}))"
    missing_indices = (
        f"filter(sequence(0, {len(cols) - 1}), i -> {missing_bit.format('i')} = 1)"
    )
    # Index -1 is added to every row, so its totals are the row count and per-column missing counts.
    totals = array_sql(
        f"sum(count * {missing_bit.format(i)})" for i in range(len(cols))
    )
    matrix = (
        patterns.selectExpr(
            "*", f"explode(array_append({missing_indices}, -1)) AS place"
        )
        .groupBy("place")
        .agg(expr(f"named_struct('n', sum(count), 'shared', {totals}) AS totals"))
        .selectExpr("map_from_entries(collect_list(struct(place, totals))) AS totals")
    )
    col_indices = f"explode(sequence(0, {len(cols) - 1}))"
    return (
        matrix.selectExpr("*", f"{col_indices} AS a")
        .selectExpr("*", f"{col_indices} AS b")
        .selectExpr(
            f"{column_name_sql(cols, 'a')} AS column_a",
            f"{column_name_sql(cols, 'b')} AS column_b",
            "coalesce(totals[a].shared[b], 0) AS n_both",
            "double(totals[-1].n) AS n",
            "double(totals[-1].shared[a]) AS n_a",
            "double(totals[-1].shared[b]) AS n_b",
        )
        .selectExpr(
            "column_a",
            "column_b",
            "n_both",
            "try_divide(n * n_both - n_a * n_b, sqrt(n_a * (n - n_a) * (n_b * (n - n_b)))) AS r",
        )
    )


def missing_patterns(
    df: DataFrame, pattern_cols: Sequence[str] | None = None
) -> DataFrame:
    """For rows where ``missing_column`` is missing, count each ``pattern_value`` of every other
    ``pattern_column`` (by default the text columns). Null counts as a pattern value.

    One aggregate per value covers all missing counts, so long strings are shuffled only once.
    """
    missing_flags = _missing_indicator_exprs(df)
    pattern_cols = columns_of_type(df, "text") if pattern_cols is None else pattern_cols
    entries = ", ".join(f"{literal(col)}, string({quote(col)})" for col in pattern_cols)
    value_map = f"CAST(map({entries}) AS MAP<STRING, STRING>)"
    counts = ", ".join(
        f"{literal(col)}, sum(gap{i})" for i, col in enumerate(missing_flags)
    )
    return (
        df.where(f"{' + '.join(missing_flags.values())} > 0")
        .selectExpr(
            f"explode({value_map}) AS (pattern_column, pattern_value)",
            *(f"{flag} AS gap{i}" for i, flag in enumerate(missing_flags.values())),
        )
        .groupBy("pattern_column", "pattern_value")
        .agg(expr(f"map({counts}) AS counts"))
        .selectExpr("*", "explode(counts) AS (missing_column, n_rows)")
        .where("n_rows > 0 AND missing_column != pattern_column")
        .select("missing_column", "pattern_column", "pattern_value", "n_rows")
    )


def impute(
    df: DataFrame, text_fill: str = "Unknown", ids: Sequence[str] = ()
) -> DataFrame:
    """Fill missing text with ``text_fill`` and missing numbers with their column's exact median.

    Other values are unchanged, and an all-null numeric column stays null. An integer or decimal
    column becomes double only if it has missing values and the cast is lossless. If the cast would
    lose precision, the median is cast to the column's type instead.
    """
    float_cols = columns_of_type(df, "float", exclude=ids)
    exact_numeric_cols = columns_of_type(df, "number", exclude=[*ids, *float_cols])
    fill_exprs = {
        col: f"coalesce({finite_sql(col)}, {quote(col + '_median')})"
        for col in float_cols
    }
    for col, dtype in _get_imputation_types(df, exact_numeric_cols).items():
        fill_exprs[col] = (
            f"coalesce({quote(col)}, CAST({quote(col + '_median')} AS {dtype}))"
        )
    numeric_cols = list(fill_exprs)
    fill_exprs |= {
        col: f"coalesce({quote(col)}, {literal(text_fill)})"
        for col in columns_of_type(df, "text", exclude=ids)
    }
    with_medians = (
        join_summary(df, medians(df, numeric_cols), ()) if numeric_cols else df
    )
    return replace_columns(with_medians, fill_exprs).select(*map(quote, df.columns))


def _get_imputation_types(df: DataFrame, cols: Sequence[str]) -> dict[str, str]:
    """Map each of ``cols`` that has nulls to double if the cast is lossless, else its own type."""
    if not cols:
        return {}
    dtypes = dict(df.dtypes)
    type_exprs = (f"""CASE
            WHEN count({name}) = count(*) THEN NULL
            WHEN every(try_cast(double({name}) AS {dtype}) <=> {name}) THEN 'double'
            ELSE '{dtype}'
        END""" for name, dtype in ((quote(col), dtypes[col]) for col in cols))
    return {
        col: dtype
        for col, dtype in zip(cols, df.selectExpr(*type_exprs).first())
        if dtype
    }


def _missing_indicator_exprs(df: DataFrame) -> dict[str, str]:
    """Map each column to a SQL expression that is 1 if its value is missing, else 0."""
    float_cols = columns_of_type(df, "float")
    presence_checks = {True: "abs({}) < double('inf')", False: "{} IS NOT NULL"}
    return {
        col: f"IF({presence_checks[col in float_cols].format(quote(col))}, 0, 1)"
        for col in df.columns
    }

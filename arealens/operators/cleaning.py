"""Column selection, row filtering and type conversion for raw text extracts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from arealens.functions.numeric import (
    finite,
    finite_sql,
    is_finite_sql,
    round_half_even,
)
from arealens.functions.parsing import (
    nullify_tokens_sql,
    ordered_category,
    to_number_sql,
    to_time,
)
from arealens.functions.sql import array_sql, quote

TYPE_GROUPS = {
    "number": (NumericType,),
    "float": (DoubleType, FloatType),
    "text": (StringType,),
    "time": (DateType, TimestampType, TimestampNTZType),
}


@dataclass(frozen=True)
class CleaningSpec:
    """Target column types for an extract. ``categories`` maps a column to its levels."""

    numbers: Sequence[str] = ()
    times: Sequence[str] = ()
    categories: Mapping[str, Sequence[str]] = field(default_factory=dict)


def columns_of_type(
    df: DataFrame, type_group: str, exclude: Sequence[str] = ()
) -> list[str]:
    """Return the names of the columns in one of the ``TYPE_GROUPS``, in schema order."""
    return [
        column.name
        for column in df.schema
        if isinstance(column.dataType, TYPE_GROUPS[type_group])
        and column.name not in exclude
    ]


def select_by_type(df: DataFrame, type_group: str) -> DataFrame:
    """Select the columns in one of the ``TYPE_GROUPS``."""
    return df.select(*map(quote, columns_of_type(df, type_group)))


def existing_columns(df: DataFrame, cols: Sequence[str]) -> list[str]:
    """Return the names in ``cols`` that exist in ``df``."""
    return [name for name in cols if name in df.columns]


def select_existing(
    df: DataFrame, cols: Sequence[str], rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Select the ``cols`` that exist in ``df``, optionally renaming them."""
    return df.select(*map(quote, existing_columns(df, cols))).withColumnsRenamed(
        dict(rename or {})
    )


def clean(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Convert columns to the types declared in ``spec``; unparseable values become null.

    Columns missing from ``df`` are skipped, so one spec works across schemas. Columns that are
    already typed keep their values, so the operation is idempotent.
    """
    text_cols = columns_of_type(df, "text")
    unparsed_cols = [name for name in spec.numbers if name in text_cols]
    # Parse in a single transform: repeating the expression per column is too much code to compile.
    raw_values = f"CAST({array_sql(map(quote, unparsed_cols))} AS ARRAY<STRING>)"
    numbers = expr(f"transform({raw_values}, _cell -> {to_number_sql('_cell')})")
    cleaned = {
        name: finite(name)
        for name in existing_columns(df, spec.numbers)
        if name not in text_cols
    }
    cleaned |= {
        name: expr(f"get(_numbers, {i})") for i, name in enumerate(unparsed_cols)
    }
    cleaned |= {name: to_time(name) for name in spec.times if name in text_cols}
    cleaned |= {
        name: ordered_category(name, levels)
        for name, levels in spec.categories.items()
        if name in text_cols
    }
    return df.withColumn("_numbers", numbers).withColumns(cleaned).drop("_numbers")


def nullify_sentinels(df: DataFrame, tokens: Sequence[str] = ("?",)) -> DataFrame:
    """Replace strings that exactly match one of the sentinel ``tokens`` with null."""
    text_cols = columns_of_type(df, "text")
    return replace_columns(
        df, {name: nullify_tokens_sql(quote(name), tokens) for name in text_cols}
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, so missing numbers have one representation."""
    return replace_columns(
        df, {name: finite_sql(name) for name in columns_of_type(df, "float")}
    )


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions, preserving column order."""
    return df.selectExpr(
        *(
            f"{expressions.get(name, quote(name))} AS {quote(name)}"
            for name in df.columns
        )
    )


def is_complete_sql(df: DataFrame, cols: Sequence[str], how: str = "any") -> str:
    """Build a SQL predicate that is false when ``any``, or ``all``, of ``cols`` are missing."""
    float_cols = columns_of_type(df, "float")
    predicates = [
        is_finite_sql(c) if c in float_cols else f"{quote(c)} IS NOT NULL" for c in cols
    ]
    return "(" + {"any": " AND ", "all": " OR "}[how].join(predicates) + ")"


def complete_cases(df: DataFrame, cols: Sequence[str], how: str = "any") -> DataFrame:
    """Drop the rows where ``any``, or ``all``, of ``cols`` are missing."""
    return df.where(is_complete_sql(df, cols, how))


def complete_numeric_cases(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with missing ``cols``, then select ``keep`` plus ``cols`` cast to double.

    The cast columns are marked non-nullable, which halves the code Spark generates for arithmetic.
    """
    cast_exprs = (f"coalesce(double({quote(col)}), 0) AS {quote(col)}" for col in cols)
    return complete_cases(df, cols).selectExpr(*map(quote, keep), *cast_exprs)


def round_numeric(df: DataFrame, digits: int) -> DataFrame:
    """Round every floating-point column half to even, for presentation."""
    return df.withColumns(
        {name: round_half_even(name, digits) for name in columns_of_type(df, "float")}
    )

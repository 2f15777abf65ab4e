"""Labelling and formatting expressions: demographic labels, significance stars and bin labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    expr,
    initcap,
    left,
    lit,
    lower,
    regexp_replace,
    translate,
    upper,
)

from arealens.functions.numeric import finite_sql
from arealens.functions.sql import array_sql, literal, quote

# Significance stars mapped to their exclusive upper p-value thresholds.
SIGNIFICANCE_LEVELS = {"***": 0.001, "**": 0.01, "*": 0.05}
NOT_SIGNIFICANT = "ns"


def majority_label(
    share_cols: Mapping[str, str],
    threshold: float = 50,
    prefix: str = "Majority ",
    default: str = "Diverse",
) -> Column:
    """Label the first group in ``share_cols`` (group to column) strictly above ``threshold``."""
    branches = " ".join(
        f"WHEN {finite_sql(name)} > {threshold}D THEN {literal(prefix + group)}"
        for group, name in share_cols.items()
    )
    return expr(f"CASE {branches} ELSE {literal(default)} END")


def plurality_label(
    share_cols: Mapping[str, str], prefix: str = "Plurality "
) -> Column:
    """Label the group with the largest share (the first on ties); null if all are missing."""
    max_share = f"array_max({array_sql(map(finite_sql, share_cols.values()))})"
    branches = " ".join(
        f"WHEN {quote(name)} THEN {literal(prefix + group)}"
        for group, name in share_cols.items()
    )
    return expr(f"CASE {max_share} {branches} END")


def significance_stars(p_value: str) -> Column:
    """Map a p-value to significance stars, treating a missing value as not significant."""
    branches = " ".join(
        f"WHEN {quote(p_value)} < {threshold}D THEN '{stars}'"
        for stars, threshold in SIGNIFICANCE_LEVELS.items()
    )
    return expr(f"CASE {branches} ELSE '{NOT_SIGNIFICANT}' END")


def label_at_index(index_col: str, labels: Sequence[str]) -> Column:
    """Look up a label by the 1-based index in ``index_col``, preserving nulls."""
    return expr(f"get({array_sql(map(literal, labels))}, {quote(index_col)} - 1)")


def slugify(name: str) -> Column:
    """Convert a display name to a lowercase, underscore-separated key."""
    return btrim(regexp_replace(lower(quote(name)), r"[^\p{L}\p{N}]+", "_"), lit("_"))


def title_case(name: str) -> Column:
    """Convert a snake_case key to title case: ``rent_burdened`` becomes ``Rent Burdened``."""
    return initcap(translate(quote(name), "_", " "))


def abbreviate(name: str, length: int = 3) -> Column:
    """Return the first ``length`` letters in uppercase, for compact chart labels."""
    return upper(left(regexp_replace(quote(name), r"\P{L}+", ""), lit(length)))


def format_percent(name: str, digits: int = 1) -> Column:
    """Format a percentage as a chart label such as ``12.5%``, preserving nulls."""
    value = finite_sql(name)
    return expr(f"IF({value} IS NULL, NULL, format_string('%.{digits}f%%', {value}))")

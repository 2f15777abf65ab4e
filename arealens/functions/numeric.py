"""Numeric expressions. NaN and infinite values are treated as missing throughout the library."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from arealens.functions.sql import quote


def is_finite_sql(name: str) -> str:
    """Build a SQL check for finite values that supports Parquet predicate pushdown."""
    return f"({quote(name)} > double('-inf') AND {quote(name)} < double('inf'))"


def finite_sql(name: str) -> str:
    """Build the SQL expression for :func:`finite`."""
    return (
        f"IF(abs(double({quote(name)})) < double('inf'), double({quote(name)}), NULL)"
    )


def finite(name: str) -> Column:
    """Cast a column to double, keeping its name and replacing NaN and infinities with null."""
    return expr(f"{finite_sql(name)} AS {quote(name)}")


def variance_sql(value: str, ddof: int) -> str:
    """Build a variance aggregate: exactly 0 for a constant, null with at most ``ddof`` values.

    Merging partial variances introduces rounding error, which a later division would amplify.
    """
    variance_func = {0: "var_pop", 1: "var_samp"}[ddof]
    return f"({variance_func}({value}) * int(min({value}) < max({value})))"


def sum_shares(share_cols: Sequence[str], null_as_zero: bool = False) -> Column:
    """Sum the share columns. Any missing value makes the sum null unless ``null_as_zero``."""
    template = "coalesce({}, 0D)" if null_as_zero else "{}"
    return expr(" + ".join(template.format(finite_sql(name)) for name in share_cols))


def round_half_even(name: str, digits: int = 0) -> Column:
    """Round the binary value half to even, as NumPy does: 1.015 becomes 1.01, not 1.02."""
    return expr(f"rint({quote(name)} * 1e{digits}) / 1e{digits}")


def min_max_scale(value: str, low: str, high: str) -> Column:
    """Scale ``value`` so that ``low`` maps to 0 and ``high`` to 1; null if the bounds are equal."""
    return expr(f"try_divide({value} - {low}, {high} - {low})")


def equal_width_bin_sql(value: str, low: str, high: str, num_bins: str | int) -> str:
    """Build SQL for the 1-based bin index over ``[low, high]``. The last bin includes ``high``."""
    position = f"try_divide({num_bins} * ({value} - {low}), {high} - {low})"
    return f"int(least({num_bins} - 1, coalesce(floor({position}), 0)) + 1)"

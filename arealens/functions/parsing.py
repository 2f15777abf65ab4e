"""Parse strings into typed values. Malformed input becomes null instead of failing the job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from arealens.functions.sql import array_sql, literal, quote

# CSV values treated as null when they match the entire field.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null", "None")

# Spark's casts alone are too lenient: they accept '1d', 'inf' or a bare year.
_DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_INTEGER_PATTERN = r"^ *[+-]?[0-9]{1,18} *\z"
_ISO_DATE_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)
_MONTH_FIRST_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"


def nullify_tokens_sql(expr: str, tokens: Sequence[str] = MISSING_TOKENS) -> str:
    """Build SQL that replaces ``expr`` with null when it exactly matches one of ``tokens``."""
    if not tokens:
        return expr
    return f"IF({expr} IN ({', '.join(map(literal, tokens))}), NULL, {expr})"


def is_integer_sql(expr: str) -> str:
    """Build a SQL check that ``expr`` is an integer string guaranteed to fit in a bigint."""
    return f"({expr} RLIKE {literal(_INTEGER_PATTERN)})"


def is_number_sql(expr: str) -> str:
    """Build a SQL check that ``expr`` is a finite ASCII decimal, ignoring surrounding spaces."""
    return f"({expr} RLIKE {literal(_DECIMAL_PATTERN)} AND abs(try_cast({expr} AS DOUBLE)) < double('inf'))"


def to_number_sql(expr: str) -> str:
    """Build the SQL equivalent of :func:`to_number` for the expression ``expr``."""
    return f"IF({is_number_sql(expr)}, try_cast({expr} AS DOUBLE), NULL)"


def to_number(name: str) -> Column:
    """Parse decimals such as ``+3``, ``.25`` or ``1.2e+03``, but not ``1,250`` or ``12%``."""
    return F.expr(to_number_sql(quote(name)))


def to_time(name: str, formats: Sequence[str] = ()) -> Column:
    """Parse ``2024-06-30``, ``2024-06-30 23:59:59`` or ``6/30/2024`` as ``TIMESTAMP_NTZ``.

    ``formats`` lists fallback Spark datetime patterns to try, in order.
    """
    trimmed = f"trim({quote(name)})"
    default_timestamp = F.expr(f"""try_cast(CASE
            WHEN {trimmed} RLIKE {literal(_ISO_DATE_PATTERN)} THEN {trimmed}
            WHEN {trimmed} RLIKE {literal(_MONTH_FIRST_DATE_PATTERN)}
            THEN regexp_replace({trimmed}, {literal(_MONTH_FIRST_DATE_PATTERN)}, '$3-$1-$2')
        END AS TIMESTAMP_NTZ)""")
    fallback_timestamps = [
        F.expr(
            f"CAST(try_to_timestamp({trimmed}, {literal(pattern)}) AS TIMESTAMP_NTZ)"
        )
        for pattern in formats
    ]
    return coalesce(default_timestamp, *fallback_timestamps)


def ordered_category(name: str, levels: Sequence[str]) -> Column:
    """Return the value if it exactly matches one of ``levels``, otherwise null."""
    return F.expr(
        f"IF({quote(name)} IN ({', '.join(map(literal, levels))}), {quote(name)}, NULL)"
    )


def category_order(name: str, levels: Sequence[str]) -> Column:
    """Return the value's 1-based index in ``levels`` as a sort key, or null if not found."""
    return F.expr(
        f"int(nullif(array_position({array_sql(map(literal, levels))}, {quote(name)}), 0))"
    )


def normalize_code(name: str, width: int = 5, pad: bool = False) -> Column:
    """Extract the first ``width`` consecutive ASCII digits of an area code.

    Returns null, never an empty string, if there is no match. With ``pad``, shorter all-digit
    codes are left-padded to restore leading zeros lost when they were read as numbers upstream.
    """
    text = f"string({quote(name)})"
    code = f"nullif(regexp_extract({text}, '[0-9]{{{width}}}', 0), '')"
    if not pad:
        return F.expr(code)
    short_pattern = literal(rf"^ *[0-9]{{1,{width}}} *\z")
    return F.expr(
        f"IF({text} RLIKE {short_pattern}, lpad(trim({text}), {width}, '0'), {code})"
    )

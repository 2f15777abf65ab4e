"""Helpers for quoting and building SQL expression strings.

Operators apply the same expression to dozens of columns. A SQL string is sent to Spark in a single
call, whereas a tree of ``Column`` objects requires several calls per node.
"""

from __future__ import annotations

from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array_sql(exprs: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(exprs)})"


def group_hash_sql(group_cols: Iterable[str], *extra_exprs: str) -> str:
    """Build SQL for a null-safe 64-bit hash of the grouping columns and ``extra_exprs``."""
    key_exprs = [
        expr for key in map(quote, group_cols) for expr in (key, f"isnull({key})")
    ]
    return f"xxhash64({', '.join([*key_exprs, *extra_exprs] or ['0'])})"

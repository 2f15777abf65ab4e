"""Keeping generated code small.

The JVM does not compile methods beyond 8,000 bytes, and a stage that outgrows this runs about ten
times slower. The usual cause is one long expression that the optimizer has copied many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from arealens.functions.sql import quote


def with_pushdown_barrier(df: DataFrame, *cols: str) -> DataFrame:
    """Move derived ``cols`` to the end, and keep their formulas out of later filters and joins.

    The values pass through a generator of exactly one row. Filters on all other columns are still
    pushed down to the scan.
    """
    names = ", ".join(map(quote, cols))
    return df.selectExpr(f"* EXCEPT ({names})", f"inline(array(struct({names})))")

"""Joins with key validation, and deduplication to the latest row per key. Null keys never match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from arealens.functions.sql import quote
from arealens.runtime.expressions import with_pushdown_barrier
from arealens.runtime.lookups import SLOT


def key_counts(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Count the rows per join key on each side, as ``n_left`` and ``n_right``."""
    tagged = left.selectExpr(*on, "true AS _left").union(
        right.selectExpr(*on, "false AS _left")
    )
    return tagged.groupBy(*on).agg(
        expr("count_if(_left) AS n_left"), expr("count_if(NOT _left) AS n_right")
    )


def repeated_keys(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return :func:`key_counts` for the non-null join keys that are duplicated on either side."""
    return (
        key_counts(left, right, on)
        .dropna(subset=list(on))
        .where("n_left > 1 OR n_right > 1")
    )


def join_one_to_one(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    strict: bool = True,
) -> DataFrame:
    """Join on a key that should be unique on both sides.

    If ``strict``, a duplicate key raises ``ValueError``. Otherwise all rows with that key are
    dropped from the side that has the duplicates, since the match is ambiguous. Use
    :func:`repeated_keys` to list those keys. If ``left`` is bucketed by the join key, it is not
    shuffled.
    """
    if strict and (duplicates := repeated_keys(left, right, on).take(1)):
        raise ValueError(
            f"The join is not one-to-one, for example at {duplicates[0].asDict()}."
        )
    right = _drop_non_unique_keys(right, on)
    if SLOT not in left.columns:
        return _drop_non_unique_keys(left, on).join(right, list(on), how)
    # Stop the optimizer from removing the constant join key, which would prevent a bucketed join.
    right = with_pushdown_barrier(right.withColumn(SLOT, lit(0)), *on, SLOT)
    left = _drop_non_unique_keys(left.where(f"{SLOT} < 1"), [*on, SLOT])
    return left.join(right, [*on, SLOT], how).drop(SLOT)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Columns in ``max_cols`` instead take their maximum over all rows of the key. This uses an
    aggregate rather than a window, so skewed keys are partially aggregated before the shuffle.
    """
    other_cols = [col for col in df.columns if col not in (*keys, *order_by, *max_cols)]
    return (
        df.groupBy(*keys)
        .agg(
            F.max(struct(*map(quote, [*order_by, *other_cols]))).alias("_row"),
            *(F.max(col).alias(col) for col in max_cols),
        )
        .select(*keys, *max_cols, "_row.*")
        .select(*map(quote, df.columns))
    )


def _drop_non_unique_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    other_cols = [quote(col) for col in df.columns if col not in on]
    return (
        df.dropna(subset=list(on))
        .groupBy(*on)
        .agg(
            count("*").alias("_copies"),
            *(expr(f"first({c}) AS {c}") for c in other_cols),
        )
        .where("_copies = 1")
        .drop("_copies")
    )

"""Ranking, top-k and deterministic sampling without sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, row_number

from arealens.functions.sql import array_sql, quote
from arealens.operators.cleaning import complete_cases
from arealens.operators.order_statistics import order_statistics
from arealens.operators.reshape import melt_numbered
from arealens.runtime.expressions import with_pushdown_barrier
from arealens.runtime.lookups import join_summary
from arealens.runtime.storage import stage


def rank_first(
    df: DataFrame, col: str, id_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``rank_no``, ascending by ``col`` then ``id_col``, and the group size ``n``.

    Rows are range-partitioned, so a large group spans many tasks. They are numbered within each
    partition, then offset by the row counts of the preceding partitions. The numbered rows are
    staged in between because Spark resamples the range boundaries on every evaluation. Rows with
    a missing ``col`` are dropped.
    """
    sort_cols = [*by, col, id_col]
    numbered_df = stage(
        complete_cases(df, [col])
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _task",
            "monotonically_increasing_id() AS _place",
        )
    )
    window = Window.partitionBy(*by)
    offsets_df = (
        numbered_df.groupBy(*by, "_task")
        .agg(count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select(
            *by,
            "_task",
            (F.sum("_rows").over(window.orderBy("_task")) - F.col("_last")).alias(
                "_offset"
            ),
            F.sum("_rows").over(window).alias("n"),
        )
    )
    return join_summary(numbered_df, offsets_df, [*by, "_task"]).selectExpr(
        "* EXCEPT (_task, _place, _offset)", "_place + _offset AS rank_no"
    )


def split_by_rank(
    df: DataFrame,
    col: str,
    id_col: str,
    last_positions: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Split each group, ordered by ``col`` then ``id_col``, into contiguous buckets of exact sizes.

    ``last_positions`` gives the end position of every bucket except the last, in the format used
    by ``order_statistics``. Adds the 1-based bucket number ``part_no`` and the group size ``n``.
    Buckets are assigned by comparing rows with the cut points, which avoids shuffling the rows.
    Rows with a missing ``col`` are dropped.
    """
    valid_df = complete_cases(df, [col])
    indices = range(len(last_positions))
    bounds = [
        f"coalesce(picks[{i}].{x}, 0) AS _{x}{i}"
        for i in indices
        for x in ("value", "id")
    ]
    cuts_df = order_statistics(valid_df, col, last_positions, by, id_col).selectExpr(
        *by, "n", *bounds
    )
    split_df = join_summary(valid_df, cuts_df, by).selectExpr(
        *map(quote, df.columns),
        "n",
        f"{_part_number_sql(col, id_col, indices)} AS part_no",
    )
    return with_pushdown_barrier(split_df, "part_no")


def split_by_ranks(
    df: DataFrame,
    last_positions: Mapping[str, Sequence[str]],
    id_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`split_by_rank` to several columns in shared passes, adding ``<col>_part``.

    Rows with a missing value in any of these columns are dropped.
    """
    cols = list(last_positions)
    n_cuts = max(map(len, last_positions.values()))
    valid_df = complete_cases(df, cols)
    positions = [
        f"{array_sql(ends[min(i, len(ends) - 1)] for ends in last_positions.values())}[_column]"
        for i in range(n_cuts)
    ]
    long_df = melt_numbered(valid_df, [*by, id_col], cols)
    cuts_df = order_statistics(long_df, "value", positions, [*by, "_column"], id_col)
    bounds = (
        f"coalesce(max(picks[{i % n_cuts}].{x}) FILTER (WHERE _column = {i // n_cuts}), 0) AS _{x}{i}"
        for i in range(n_cuts * len(cols))
        for x in ("value", "id")
    )
    part_cols = {
        f"{col}_part": expr(
            _part_number_sql(col, id_col, range(i * n_cuts, i * n_cuts + len(ends)))
        )
        for i, (col, ends) in enumerate(last_positions.items())
    }
    split_df = join_summary(
        valid_df, cuts_df.groupBy(*by).agg(*map(expr, bounds)), by
    ).withColumns(part_cols)
    return with_pushdown_barrier(
        split_df.select(*map(quote, [*df.columns, *part_cols])), *part_cols
    )


def split_at_random(
    df: DataFrame,
    id_col: str,
    last_positions: Sequence[str],
    by: Sequence[str],
    seed: int,
) -> DataFrame:
    """Apply :func:`split_by_rank` in a random order determined only by ``id_col`` and ``seed``."""
    hashed_df = df.withColumn("_lot", lot(id_col, seed))
    return split_by_rank(hashed_df, "_lot", id_col, last_positions, by).drop("_lot")


def sample_n(
    df: DataFrame, size: int, id_col: str, by: Sequence[str] = (), seed: int = 0
) -> DataFrame:
    """Sample exactly ``size`` rows per group without replacement, keeping smaller groups in full.

    Adds ``draw_no`` and a ``sampled`` flag indicating whether the group was downsampled. The
    result is independent of input order and partitioning.
    """
    if size < 1:
        raise ValueError("A sample has at least one row.")
    window = Window.partitionBy(*by).orderBy(lot(id_col, seed), id_col)
    if by:
        sample_df = split_at_random(df, id_col, [f"least({size}, n) - 1"], by, seed)
        sample_df = sample_df.where("part_no = 1")
    else:
        # A single scan is enough. Fetch one extra row to detect whether the input exceeds `size`.
        sample_df = df.orderBy(lot(id_col, seed), id_col).limit(size + 1)
        sample_df = sample_df.withColumn("n", count("*").over(Window.partitionBy()))
    numbered_df = sample_df.withColumns(
        {"draw_no": row_number().over(window), "sampled": F.col("n") > size}
    )
    return numbered_df.where(f"draw_no <= {size}").drop("part_no", "n")


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per group with ``rank_no``. End ``order_by`` with a unique key.

    Spark limits each partition to ``k`` rows per group before the shuffle, for any ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(f"rank_no <= {k}")


def lot(id_col: str, seed: int) -> Column:
    """Return a pseudo-random sort key: a 53-bit hash, exactly representable as a double."""
    return expr(f"shiftrightunsigned(xxhash64({seed}, {quote(id_col)}), 11)")


def _part_number_sql(col: str, id_col: str, indices: range) -> str:
    value, key = quote(col), quote(id_col)
    conditions = (
        f"{value} > _value{i} OR {value} = _value{i} AND {key} > _id{i}"
        for i in indices
    )
    return " + ".join(["1", *(f"IF({condition}, 1, 0)" for condition in conditions)])

"""Size- and skew-aware joins for attaching per-group aggregates to their source rows.

A window partitioned by group would send the whole group to one task. Operators therefore aggregate
first and join the result back, using a broadcast join if its measured size is small enough and a
shuffle join with salted hot keys otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    expr,
    inline,
    inline_outer,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from arealens.functions.sql import quote
from arealens.runtime.expressions import with_pushdown_barrier
from arealens.runtime.storage import checkpoint_rows

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20

# Read a materialized table with this many tasks per core, or more if each gets MIN_TASK_BYTES.
TASKS_PER_CORE = 2
MIN_TASK_BYTES = 1 << 20

# A key that produces more joined rows than this is salted into splits of about this size.
ROWS_PER_TASK = 1_000_000
# Salt only the N hottest keys. Any other key has less than 1/N of the work and needs no split.
MAX_SALTED_KEYS = 10_000
MAX_JOIN_TASKS = 20_000

# Maximum Bloom filter size in 64-bit words (24 MB as a table), regardless of the number of keys.
SIEVE_WORDS = 1 << 20

# Tables are bucketed by their keys and this salt column, which is 0 unless the key is skewed.
SLOT = "_slot"


class TableSize(NamedTuple):
    """Row count and uncompressed size in bytes of a materialized table."""

    rows: int
    bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the broadcast row and byte limits."""
        return self.rows <= MAX_BROADCAST_ROWS and self.bytes <= MAX_BROADCAST_BYTES


_sizes: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()


def materialize(summary: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that downstream steps do not recompute it.

    Its size is measured while it is written to shared storage, where it survives executor loss.
    Small results are coalesced regardless of the number of shuffle partitions, so partitioning
    is not preserved.
    """
    if summary in _sizes:
        return summary
    width_exprs = [
        _variable_width_sql(quote(field.name), field.dataType)
        for field in summary.schema
    ]
    row_bytes_sql = " + ".join(
        [f"{8 * len(width_exprs) + 8}L", *filter(None, width_exprs)]
    )
    observed_df = summary.observe(
        "size", count("*"), expr(f"coalesce(sum({row_bytes_sql}), 0)")
    )
    checkpoint_df = checkpoint_rows(observed_df)
    # An Observation would wait for a listener event, which a busy application may drop.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("size")
    size = TableSize(metrics.getLong(0), metrics.getLong(1))
    checkpoint_df = _coalesce_by_size(checkpoint_df, size)
    _sizes[checkpoint_df] = size
    return checkpoint_df


def get_table_size(table: DataFrame) -> TableSize:
    """Return the recorded size of a DataFrame returned by ``materialize``."""
    return _sizes[table]


def join_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``summary`` to ``df`` on the group keys (``how``: inner or left).

    The join is null-safe. Without keys, the whole summary is cross joined via a scalar subquery,
    and ValueError is raised if it exceeds the broadcast limits.
    """
    summary = materialize(summary)
    size = get_table_size(summary)
    if by and size.fits_broadcast:
        return join_groups(df, broadcast(summary), by, how)
    if by:
        if how == "inner":
            df, _ = split_by_candidate_keys(df, summary, by)
        loads = df.groupBy(*map(quote, by)).agg(count("*").alias("_load"))
        return salted_join(df, summary, by, loads, how)
    if not size.fits_broadcast:
        raise ValueError(
            f"A table of {size.rows} rows and {size.bytes} bytes needs join keys."
        )
    if size.rows == 1:
        summary_struct = summary.selectExpr("struct(*)").scalar().alias("_figures")
        return df.select("*", summary_struct).selectExpr(
            "* EXCEPT (_figures)", "_figures.*"
        )
    summary_rows = summary.selectExpr("collect_list(struct(*))").scalar()
    return df.select(
        "*", inline(summary_rows) if how == "inner" else inline_outer(summary_rows)
    )


def split_by_candidate_keys(
    df: DataFrame, keys: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that cannot.

    Uses a blocked Bloom filter of bounded size. There are no false negatives, so only the first
    DataFrame needs the exact join. The false positive rate is about 1% at five million keys and
    50% at 35 million, and eventually reaches 100%. Key matching is null-safe.
    """
    key_cols = list(map(quote, by))
    key_schema = df.select(*key_cols).union(keys.select(*key_cols)).schema

    def get_word_index_and_mask(alias: str) -> tuple[Column, Column]:
        key_hash = xxhash64(
            *(col(f"{alias}.{quote(k.name)}").cast(k.dataType) for k in key_schema)
        )
        mask, one = lit(0), lit(1).cast("long")
        for shift in (0, 6, 12):
            bit = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(call_function("shiftleft", one, bit))
        return shiftrightunsigned(key_hash, 18) % SIEVE_WORDS, mask

    word_index, mask = get_word_index_and_mask("wanted")
    bloom_df = (
        keys.alias("wanted")
        .groupBy(word_index.alias("word"))
        .agg(bit_or(mask).alias("bits"))
    )
    word_index, mask = get_word_index_and_mask("sifted")
    bloom_df = broadcast(bloom_df.alias("sieve"))
    probed_df = df.alias("sifted").join(
        bloom_df, word_index == col("sieve.word"), "left"
    )
    might_match = col("sieve.bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.where(might_match).select("sifted.*"), probed_df.where(
        ~might_match
    ).select("sifted.*")


def anti_join_keys(df: DataFrame, keys: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in ``keys``, shuffling at most the Bloom filter matches."""
    keys = materialize(keys.select(*map(quote, by)))
    if get_table_size(keys).fits_broadcast:
        return df.join(broadcast(keys), list(by), "left_anti")
    candidate_df, unmatched_df = split_by_candidate_keys(df, keys, by)
    return candidate_df.join(keys, list(by), "left_anti").unionByName(unmatched_df)


def join_groups(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Lazily join on the group keys with null-safe equality (``how``: inner or left)."""
    if not by:
        return join_summary(left, right, by, how)
    aliases = {key: f"_right_key_{i}" for i, key in enumerate(by)}
    condition = " AND ".join(
        f"{quote(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined_df.drop(*aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    loads: DataFrame,
    how: str = "inner",
    spread_by: str = "spark_partition_id()",
) -> DataFrame:
    """Join like ``join_groups``, salting hot keys to distribute them across tasks.

    ``loads`` contains the ``by`` columns and ``_load``, the output row count per key. Left rows of
    a hot key are salted by the integer expression ``spread_by``, and its right rows are replicated
    for every salt value. The result does not depend on the session configuration.
    """
    hot_keys = materialize(
        loads.where(col("_load") > ROWS_PER_TASK)
        .orderBy(desc("_load"))
        .limit(MAX_SALTED_KEYS)
        .selectExpr(*map(quote, by), f"ceil(_load / {ROWS_PER_TASK}) AS _parts")
        .withColumn("_parts", least("_parts", lit(MAX_JOIN_TASKS)))
    )
    if not get_table_size(hot_keys).rows:
        return join_groups(left, right, by, how)
    shuffle_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        shuffle_partitions,
        min(hot_keys.agg(F.sum("_parts")).first()[0], MAX_JOIN_TASKS),
    )
    # Use the same key type on both sides so the join needs no cast and reuses the partitioning.
    key_schema = (
        left.select(*map(quote, by)).union(right.select(*map(quote, by))).schema
    )
    salted_key_type = key_schema.toNullable().add("_salt", LongType())

    def salt_and_repartition(df: DataFrame, salt_sql: str) -> DataFrame:
        # An explicit partition count stops AQE from coalescing partitions that are small in bytes.
        df = join_groups(df, broadcast(hot_keys), by, "left").fillna({"_parts": 1})
        df = df.selectExpr("* EXCEPT (_parts)", f"{salt_sql} AS _salt")
        salted_key = struct(*map(quote, by), "_salt").cast(salted_key_type)
        return (
            df.withColumn("_route", salted_key)
            .drop("_salt")
            .repartition(num_partitions, "_route")
        )

    left = salt_and_repartition(left, f"pmod({spread_by}, _parts)")
    right = salt_and_repartition(right, "explode(sequence(0L, _parts - 1))").drop(*by)
    return left.join(right.hint("merge"), "_route", how).drop("_route")


def bucketed_join(
    left: DataFrame,
    stored: DataFrame,
    by: Sequence[str],
    loads: DataFrame,
    spread_by: str,
) -> DataFrame:
    """Inner join like :func:`salted_join`, avoiding a shuffle of the bucketed table ``stored``.

    Null keys are not supported. Left rows of a skewed key are replicated to each of its salt slots.
    Rows of ``stored`` are shuffled only where a slot would still exceed ``ROWS_PER_TASK``, or if
    there are too many skewed keys to broadcast.
    """
    slot_counts = (
        stored.where(f"{SLOT} > 0")
        .groupBy(*map(quote, by))
        .agg(F.max(SLOT).alias("_slots"))
    )
    skewed_keys = materialize(
        loads.where(col("_load") > ROWS_PER_TASK).join(slot_counts, list(by), "full")
    )
    if not get_table_size(skewed_keys).fits_broadcast:
        return salted_join(left, stored.drop(SLOT), by, loads, spread_by=spread_by)

    def explode_slots(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "* EXCEPT (_load, _slots)",
            "coalesce(_load, 0) / coalesce(_slots, 1) AS _load",
            f"explode(coalesce(sequence(1, _slots), array(0))) AS {SLOT}",
        )

    join_keys = [*by, SLOT]
    is_hot = col("_load") > ROWS_PER_TASK
    left = explode_slots(left.join(broadcast(skewed_keys), list(by), "left"))
    loads = explode_slots(skewed_keys)
    # Without the barrier, the optimizer would drop a constant join key and ignore the bucketing.
    joined_df = with_pushdown_barrier(left.where(~is_hot), *join_keys).join(
        stored, join_keys
    )
    if get_table_size(skewed_keys).rows:
        hot_stored_df = stored.join(
            broadcast(loads.where(is_hot)), join_keys, "left_semi"
        )
        hot_joined_df = salted_join(
            left.where(is_hot), hot_stored_df, join_keys, loads, spread_by=spread_by
        )
        joined_df = joined_df.unionByName(hot_joined_df)
    return joined_df.drop("_load", SLOT)


def _coalesce_by_size(checkpoint_df: DataFrame, size: TableSize) -> DataFrame:
    cores = checkpoint_df.sparkSession.sparkContext.defaultParallelism
    target_partitions = max(TASKS_PER_CORE * cores, size.bytes // MIN_TASK_BYTES)
    current_partitions = (
        checkpoint_df._jdf.queryExecution().logical().rdd().getNumPartitions()
    )
    return (
        checkpoint_df.coalesce(target_partitions)
        if target_partitions < current_partitions
        else checkpoint_df
    )


def _variable_width_sql(value: str, kind: DataType) -> str | None:
    """Return SQL for a value's size beyond its fixed eight bytes, or None for fixed-width types."""
    if isinstance(kind, StringType | BinaryType):
        return f"coalesce(octet_length({value}), 0)"
    if isinstance(kind, ArrayType):
        element_sql = _variable_width_sql("item", kind.elementType)
        total_sql = (
            f"aggregate({value}, 0L, (total, item) -> total + 8 + {element_sql})"
        )
        return (
            f"coalesce({total_sql if element_sql else f'8L * array_size({value})'}, 0)"
        )
    if isinstance(kind, MapType):
        keys_sql = _variable_width_sql(f"map_keys({value})", ArrayType(kind.keyType))
        return f"{keys_sql} + {_variable_width_sql(f'map_values({value})', ArrayType(kind.valueType))}"
    if isinstance(kind, StructType):
        width_exprs = [
            _variable_width_sql(f"{value}.{quote(field.name)}", field.dataType)
            for field in kind
        ]
        return " + ".join([f"{8 * len(width_exprs)}L", *filter(None, width_exprs)])
    return None

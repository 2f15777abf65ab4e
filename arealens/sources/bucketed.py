"""Read and write tables bucketed by join key, so that joins on that key do not shuffle them.

This suits large, rarely updated rows, such as boundary geometries, that are repeatedly joined to
new data. The bucket spec is stored in the table directory, so any session can read the table
without a metastore.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, count

from arealens.functions.sql import literal, quote
from arealens.runtime import lookups
from arealens.runtime.lookups import SLOT, join_summary
from arealens.runtime.storage import (
    exists,
    qualify_path,
    read_json,
    overwrite_writer,
    write_json,
)

LAYOUT_FILE = "_buckets.json"


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], buckets: int | None = None
) -> DataFrame:
    """Write ``df`` as Parquet with one file per bucket and read it back via :func:`read_bucketed`.

    ``buckets`` defaults to the number of shuffle partitions. The added ``SLOT`` column salts skewed
    keys that have too many rows for one bucket, and is 0 for all other keys.
    """
    spark = df.sparkSession
    key_cols = list(map(quote, keys))
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    slots = df.groupBy(*key_cols).agg(
        ceil(count("*") / lookups.ROWS_PER_TASK).alias("_slots")
    )
    salt_expr = "int(pmod(xxhash64(monotonically_increasing_id()), _slots)) + 1"
    salted = join_summary(df, slots.where("_slots > 1"), keys, "left")
    salted = salted.selectExpr(
        "* EXCEPT (_slots)", f"coalesce({salt_expr}, 0) AS {SLOT}"
    )
    location = qualify_path(spark, path)
    writer = overwrite_writer(salted.repartition(buckets, *key_cols, SLOT), path)
    with _temp_table_name(spark) as name:
        writer.bucketBy(buckets, *keys, SLOT).saveAsTable(
            name, format="parquet", path=location
        )
    layout = {
        "keys": list(keys),
        "buckets": buckets,
        "schema": salted.schema.toNullable().toDDL(),
    }
    write_json(spark, f"{path}/{LAYOUT_FILE}", layout)
    return read_bucketed(spark, path)


def is_bucketed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` holds a complete table written by :func:`write_bucketed`."""
    return exists(spark, f"{path}/{LAYOUT_FILE}")


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table with its bucket spec applied, for use with ``lookups.bucketed_join``."""
    layout = read_json(spark, f"{path}/{LAYOUT_FILE}")
    bucket_cols = ", ".join(map(quote, [*layout["keys"], SLOT]))
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({layout['schema']}) USING parquet CLUSTERED BY ({bucket_cols}) "
            f"INTO {layout['buckets']} BUCKETS LOCATION {literal(qualify_path(spark, path))}"
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop that table on exit.

    Spark only supports bucketing for catalog tables. Dropping an external table keeps its files.
    """
    name = f"arealens_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")

"""Read Parquet tables from a data directory. Each ``<name>.parquet`` may be a file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealens.runtime.storage import exists

# Cap the micro-batch size so that a stream processing a backlog commits progress regularly.
MAX_BYTES_PER_BATCH = 256 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table by name."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read a table, or return None if it does not exist."""
    table_exists = exists(spark, f"{data_dir}/{name}.parquet")
    return read_table(spark, data_dir, name) if table_exists else None


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that picks up files as they are added."""
    # The braces make the path a glob. The file stream source only accepts a single file as a glob.
    return (
        spark.readStream.schema(read_table(spark, data_dir, name).schema)
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )

"""Helpers for starting streaming jobs and publishing their aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from arealens.runtime.session import is_local
from arealens.sources.merged_table import MergedTable

# A revision may be redelivered at any time, so a watermark cannot bound the deduplication state.
# Default to RocksDB to keep state on disk rather than on the heap. Session settings override this.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingJob:
    """A running ``query`` and a ``read`` callable that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then read its result."""
        self.query.awaitTermination()
        return self.read()


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. "5 minutes"), or availableNow if None."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    settings = dict(STATE_SETTINGS)
    if is_local(spark):
        # AQE does not coalesce state partitions, and the default of 200 overloads a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        return (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def publish_aggregate(
    agg_df: DataFrame, keys: Sequence[str], folder: str, every: str | None
) -> StreamingJob:
    """Materialize a streaming aggregate as a table, upserting only the groups that changed."""

    def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", lit(batch_id).cast("bigint"))

    spark = agg_df.sparkSession
    table = MergedTable(
        spark, f"{folder}/current", with_batch_id(agg_df, 0).schema, keys, ["batch_id"]
    )
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.merge(with_batch_id(batch_df, batch_id))
    )
    return StreamingJob(
        start(spark, writer, folder, every), lambda: table.read().drop("batch_id")
    )

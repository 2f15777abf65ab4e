"""Incrementally ingest CSV extracts, which may arrive out of order or as duplicate copies.

Records are append-only. A small metadata table tracks the active copy of each file, so a copy from
a higher-priority (earlier) root supersedes a file's records through an upsert into that table,
without rewriting any records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from arealens.operators.summaries import aggregate_columns
from arealens.plans.columns import BY_METRO, CORE_MEASURES, METRO
from arealens.plans.ingestion import parse_extract_records
from arealens.runtime.storage import store
from arealens.sources.csv_files import extracts_in_table
from arealens.sources.merged_table import MergedTable
from arealens.streaming.jobs import StreamingJob, start


@dataclass(frozen=True)
class LoadedExtracts:
    """The tables that :func:`load_extracts` maintains in its output directory."""

    spark: SparkSession
    folder: str

    @property
    def files(self) -> MergedTable:
        """The active copy of each file, with its record count and core measure non-null counts."""
        schema = StructType.fromDDL(
            f"{METRO} string, file_name string, root_priority int, file_priority bigint, "
            "file_id bigint, batch_id bigint, n_records bigint, "
            + ", ".join(f"{measure} bigint" for measure in CORE_MEASURES)
        )
        order_cols = ["root_priority", "file_priority", "batch_id"]
        return MergedTable(
            self.spark, f"{self.folder}/files", schema, [METRO, "file_name"], order_cols
        )

    def records(self) -> DataFrame:
        """Return the combined table of cleaned records from the active copy of each file."""
        active_df = self.files.read().select("file_id", "batch_id")
        records_df = self.spark.read.parquet(f"{self.folder}/records")
        return records_df.join(active_df, ["file_id", "batch_id"], "left_semi").drop(
            "batch_id"
        )

    def diagnostics(self) -> DataFrame:
        """Return ``n_null`` and ``n_non_null`` per metro and core measure from metadata alone."""
        agg_exprs = {"n_null": "sum(n_records - {0})", "n_non_null": "sum({0})"}
        files_df = self.files.read().where("n_records > 0")
        return aggregate_columns(
            files_df,
            {measure: measure for measure in CORE_MEASURES},
            agg_exprs,
            BY_METRO,
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's records, then upsert its file metadata. This is idempotent."""
        extracts = extracts_in_table(batch_df, METRO)
        valid_df = (
            parse_extract_records(extracts.blocks)
            .where("NOT too_long")
            .drop("too_long")
        )
        counts_df = (
            store(valid_df, f"{self.folder}/records/batch_id={batch_id}")
            .groupBy("file_id")
            .agg(
                count("*").alias("n_records"),
                *(expr(f"count({m}) AS {m}") for m in CORE_MEASURES),
            )
        )
        # The merge keeps the highest-ordered row per key, so invert the ranks with bitwise NOT.
        priority_exprs = ["~root_rank AS root_priority", "~file_id AS file_priority"]
        found_df = extracts.used.where("found")
        copies_df = found_df.selectExpr(
            "*", *priority_exprs, f"{batch_id}L AS batch_id"
        )
        self.files.merge(copies_df.join(counts_df, "file_id", "left").fillna(0))


def load_extracts(
    files_df: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Stream extracts into the combined table. The job's ``read`` returns the diagnostics."""
    tables = LoadedExtracts(files_df.sparkSession, folder)
    writer = files_df.writeStream.foreachBatch(tables.add)
    return StreamingJob(
        start(files_df.sparkSession, writer, folder, every), tables.diagnostics
    )

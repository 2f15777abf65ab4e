"""Upsert revisions into the area snapshot and monitor model error on the revised data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from arealens.functions.numeric import finite
from arealens.operators.regression import LinearModel, predict, prediction_metrics
from arealens.operators.reshape import union_tagged
from arealens.plans import pressure
from arealens.plans.columns import AREA_KEY, BURDEN, METRO, REVISED_MEASURES, ROW_ID
from arealens.plans.geography import with_area_code
from arealens.runtime.tasks import run_concurrently
from arealens.sources.merged_table import MergedTable
from arealens.sources.sinks import write_parquet

# For each area, the latest period takes precedence, with ties broken by latest arrival time.
REVISION_ORDER = ("period", "received_at", "revision_id")


def with_month(revisions: DataFrame) -> DataFrame:
    """Drop revisions with a null period and add ``month_start``, the period truncated to month."""
    dated_df = revisions.where("period IS NOT NULL")
    return dated_df.selectExpr("*", "trunc(date(period), 'MM') AS month_start")


def keyed_revisions(revisions: DataFrame) -> DataFrame:
    """Add the area key, drop revisions without an area code and set non-finite measures to null."""
    return (
        with_area_code(revisions)
        .where("code IS NOT NULL")
        .select(
            *AREA_KEY,
            "revision_id",
            METRO,
            "period",
            "received_at",
            *map(finite, REVISED_MEASURES),
        )
    )


def upsert_revisions(
    areas: DataFrame, revisions: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert revisions into the stored current-state table and return its rows.

    The first call loads the snapshot. Later calls with the same directory merge incrementally and
    are idempotent. ``outcome`` indicates whether an area was kept, updated or inserted relative to
    the snapshot. Rows without an area code are excluded and written to a separate report.
    """
    # Snapshot rows have no arrival time, so any revision for the same period takes precedence.
    snapshot = (
        with_area_code(areas)
        .where("code IS NOT NULL")
        .select(*AREA_KEY, ROW_ID, METRO, "period", *map(finite, REVISED_MEASURES))
        .selectExpr("*", "true AS in_snapshot")
    )
    changes = keyed_revisions(revisions).selectExpr("*", "false AS in_snapshot")
    source_df = snapshot.unionByName(changes, allowMissingColumns=True)
    target_table = MergedTable(
        areas.sparkSession,
        f"{output_dir}/current",
        source_df.schema,
        keys=AREA_KEY,
        precedence=(*REVISION_ORDER, ROW_ID),
        sticky=("in_snapshot",),
    )

    def merge_revisions() -> None:
        if not target_table.exists():
            target_table.merge(source_df.where("in_snapshot"))
        target_table.merge(source_df.where("NOT in_snapshot"))

    def write_rejected_rows() -> None:
        write_parquet(
            _get_rows_without_code(areas, revisions), f"{output_dir}/rows_without_code"
        )

    run_concurrently(areas.sparkSession, merge_revisions, write_rejected_rows)
    outcome_sql = """CASE
        WHEN revision_id IS NULL THEN 'kept'
        WHEN in_snapshot THEN 'updated'
        ELSE 'inserted'
    END"""
    return target_table.read().selectExpr(
        *AREA_KEY, METRO, "period", *REVISED_MEASURES, f"{outcome_sql} AS outcome"
    )


def monthly_errors(revisions: DataFrame, model: LinearModel) -> DataFrame:
    """Evaluate the snapshot's burden model on revisions by metro and month, without refitting."""
    rows = pressure.model_rows(with_month(revisions))
    required_cols = ["revision_id", METRO, "month_start", BURDEN, *pressure.TERMS]
    predictions = predict(rows.select(*required_cols).distinct(), model)
    return prediction_metrics(predictions, BURDEN, "fitted", [METRO, "month_start"])


def _get_rows_without_code(areas: DataFrame, revisions: DataFrame) -> DataFrame:
    report_cols = [METRO, "district_id", "zcta5ce"]
    sources = {
        "areas": areas.selectExpr(f"{ROW_ID} AS id", *report_cols),
        "revisions": revisions.selectExpr("revision_id AS id", *report_cols).distinct(),
    }
    return (
        with_area_code(union_tagged(sources, "source"))
        .where("code IS NULL")
        .drop("code")
    )

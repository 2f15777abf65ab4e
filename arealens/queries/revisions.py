"""Queries on the area revision feed. Streaming queries process all available data and then stop.

Rerunning a query with the same ``output_dir`` resumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealens.plans import geography, panel, pressure, revisions
from arealens.runtime.storage import new_temp_path
from arealens.sources.bucketed import is_bucketed, read_bucketed
from arealens.sources.tables import read_table, stream_table
from arealens.streaming import revisions as jobs


def upsert_area_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert revisions into the stored snapshot and return the current record for each area."""
    tables = [read_table(spark, data_dir, name) for name in ("areas", "area_revisions")]
    return revisions.upsert_revisions(
        *tables, output_dir or new_temp_path(spark, "current-areas")
    )


def area_panel_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly panel and model rent burden with area fixed effects."""
    tables = [read_table(spark, data_dir, name) for name in ("areas", "area_revisions")]
    return panel.run_panel_study(*tables, output_dir or new_temp_path(spark, "panel"))


def current_burden_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return area boundaries with the latest rent burden and commute time, including revisions.

    The first call writes the boundaries as a bucketed table. Later calls with the same
    ``output_dir`` reuse that table to avoid shuffling the geometries.
    """
    path = f"{output_dir or new_temp_path(spark, 'current-map')}/outlines"
    if is_bucketed(spark, path):
        boundaries = read_bucketed(spark, path)
    else:
        boundaries = geography.write_bucketed_boundaries(
            read_table(spark, data_dir, "area_boundaries"), path
        )
    tables = [read_table(spark, data_dir, name) for name in ("areas", "area_revisions")]
    return panel.current_map(*tables, boundaries)


def revision_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly prediction errors of each metro's snapshot model on incoming rent burdens."""
    areas, revisions_df = (
        read_table(spark, data_dir, name) for name in ("areas", "area_revisions")
    )
    return revisions.monthly_errors(revisions_df, pressure.burden_model(areas))


def stream_latest_areas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each area's latest revision. Late data for an earlier month never overwrites it."""
    output_path = output_dir or new_temp_path(spark, "latest-areas")
    return jobs.track_latest(
        _read_revision_stream(spark, data_dir), output_path
    ).finish()


def stream_monthly_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute running statistics and missing rates for incoming revisions, per metro and month."""
    output_path = output_dir or new_temp_path(spark, "monthly-summary")
    return jobs.summarize_months(
        _read_revision_stream(spark, data_dir), output_path
    ).finish()


def stream_trend_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress rent burden on commute time per metro over all revisions received so far."""
    output_path = output_dir or new_temp_path(spark, "trend-lines")
    return jobs.track_trend_lines(
        _read_revision_stream(spark, data_dir), output_path
    ).finish()


def stream_pressure_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each revision's predicted burden, index and tier using its metro's snapshot model."""
    output_path = output_dir or new_temp_path(spark, "pressure-scores")
    areas = read_table(spark, data_dir, "areas")
    return jobs.score_revisions(
        _read_revision_stream(spark, data_dir), areas, output_path
    ).finish()


def _read_revision_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "area_revisions")

"""Streaming jobs for the revision feed, which has late, out-of-order and duplicate records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from arealens.operators.reshape import melt
from arealens.operators.summaries import value_moments
from arealens.plans import pressure
from arealens.plans.columns import (
    AREA_KEY,
    BURDEN,
    BY_METRO,
    COMMUTE,
    METRO,
    REVISED_MEASURES,
)
from arealens.plans.exploration import trend_lines
from arealens.plans.revisions import REVISION_ORDER, keyed_revisions, with_month
from arealens.runtime.lookups import join_summary
from arealens.runtime.storage import commit, is_committed, store
from arealens.runtime.tasks import deduplicate_within_batches
from arealens.sources.merged_table import MergedTable
from arealens.streaming.jobs import StreamingJob, publish_aggregate, start


def track_latest(
    feed_df: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Upsert the latest revision for each area into a table.

    The merge ignores duplicate and stale revisions, so the stream itself is stateless.
    """
    spark = feed_df.sparkSession
    keyed_df = keyed_revisions(feed_df)
    table = MergedTable(
        spark, f"{folder}/current", keyed_df.schema, AREA_KEY, REVISION_ORDER
    )
    writer = keyed_df.writeStream.foreachBatch(
        lambda batch_df, _: table.merge(batch_df)
    )
    return StreamingJob(start(spark, writer, folder, every), table.read)


def summarize_months(
    feed_df: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Maintain running statistics and missing-value rates per metro, month and measure."""
    id_cols = [METRO, "month_start"]
    deduped_df = _deduplicate_revisions(
        with_month(feed_df), ["month_start", *REVISED_MEASURES]
    )
    long_df = melt(deduped_df, id_cols, REVISED_MEASURES)
    keys = [*id_cols, "column_name"]
    return publish_aggregate(value_moments(long_df, keys), keys, folder, every)


def track_trend_lines(
    feed_df: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Maintain a per-metro linear fit of rent burden on commute time over all revisions so far."""
    trends_df = trend_lines(
        _deduplicate_revisions(feed_df, [BURDEN, COMMUTE]), [COMMUTE]
    )
    return publish_aggregate(
        trends_df.select(METRO, "n", "slope", "intercept", "r2"),
        BY_METRO,
        folder,
        every,
    )


def score_revisions(
    feed_df: DataFrame, areas_df: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Append each revision's predicted burden, pressure index and tier to a table.

    The models are fitted on ``areas_df`` once and saved, so scores are consistent across restarts.
    """
    spark = feed_df.sparkSession
    models_df = _load_or_fit_models(areas_df, f"{folder}/models")
    deduped_df = _deduplicate_revisions(feed_df, pressure.PREDICTORS)
    indexed_df = pressure.score(deduped_df, models_df.drop("edges"), how="left")
    scores_df = pressure.assign_tiers_from_edges(
        indexed_df, models_df.select(METRO, "edges")
    ).select("revision_id", METRO, pressure.PREDICTION, pressure.INDEX, pressure.TIER)
    path = f"{folder}/scores"
    writer = scores_df.writeStream.format("parquet").option("path", path)
    return StreamingJob(
        start(spark, writer, folder, every),
        lambda: spark.read.schema(scores_df.schema).parquet(path),
    )


def _deduplicate_revisions(feed_df: DataFrame, cols: Sequence[str]) -> DataFrame:
    df = deduplicate_within_batches(
        feed_df.select("revision_id", METRO, *cols), "revision_id"
    )
    return df.dropDuplicates(["revision_id"])


def _load_or_fit_models(areas_df: DataFrame, path: str) -> DataFrame:
    spark = areas_df.sparkSession
    if is_committed(spark, path):
        return spark.read.parquet(path)
    model = pressure.burden_model(areas_df)
    edges_df = pressure.tier_edges(pressure.indexed_areas(areas_df, model))
    models_df = store(
        join_summary(pressure.index_parameters(model), edges_df, BY_METRO), path
    )
    commit(spark, path)
    return models_df

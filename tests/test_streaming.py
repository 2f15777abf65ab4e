"""Tests that restarted jobs produce the same output as a single run over all rows."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from arealens.queries import ingestion, revisions
from arealens.sources.merged_table import MergedTable
from arealens.sources.tables import stream_table
from arealens.streaming.extracts import LoadedExtracts
from arealens.streaming.jobs import STATE_SETTINGS
from arealens.streaming.revisions import track_trend_lines
from tests.comparing import assert_same_rows, to_pandas


class IncrementalSource:
    """An input directory that receives one table in two overlapping batches."""

    def __init__(
        self, source_dir: str, folder: Path, name: str, order: tuple[str, str]
    ):
        self.folder, self.name = folder, name
        self.rows = pq.read_table(f"{source_dir}/{name}.parquet").sort_by([order])
        (folder / f"{name}.parquet").mkdir(parents=True)
        pq.write_table(
            pq.read_table(f"{source_dir}/areas.parquet"), folder / "areas.parquet"
        )

    def deliver(self, batch_index: int) -> str:
        third = len(self.rows) // 3
        batch = self.rows[third:] if batch_index else self.rows[: 2 * third]
        pq.write_table(batch, staging_path := self.folder / "unfinished")
        staging_path.rename(
            self.folder / f"{self.name}.parquet" / f"{batch_index}.parquet"
        )
        return str(self.folder)


@pytest.fixture
def feed(data_dir, tmp_path) -> IncrementalSource:
    """Return a source that delivers the newest revisions first."""
    return IncrementalSource(
        data_dir, tmp_path / "in", "area_revisions", ("received_at", "descending")
    )


def crash_after_next_merge(spark, query, data_dir: str, output_dir: str) -> None:
    """Inject a failure after rows are merged but before the stream commits the batch."""
    original_merge = MergedTable.merge

    def merge_and_fail(table, changes):
        original_merge(table, changes)
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(MergedTable, "merge", merge_and_fail)
        with pytest.raises(
            (StreamingQueryException, RuntimeError), match="stopped for the test"
        ):
            query(spark, data_dir, output_dir)


@pytest.mark.parametrize(
    "query",
    [
        revisions.stream_latest_areas,
        revisions.stream_monthly_summary,
        revisions.stream_trend_lines,
        revisions.upsert_area_revisions,
    ],
)
def test_restart_does_not_drop_or_duplicate_revisions(
    spark, run, feed, tmp_path, query
):
    output = str(tmp_path / "out")
    assert not query(spark, feed.deliver(0), output).isEmpty()
    crash_after_next_merge(spark, query, feed.deliver(1), output)
    assert_same_rows(to_pandas(query(spark, str(feed.folder), output)), run(query))
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_running_job_publishes_incremental_results(spark, run, feed, tmp_path):
    stream = stream_table(spark, feed.deliver(0), "area_revisions")
    job = track_trend_lines(stream, str(tmp_path / "out"), every="1 second")
    try:
        job.query.processAllAvailable()
        partial_result = to_pandas(job.read())
        feed.deliver(1)
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    expected = run(revisions.stream_trend_lines)
    assert 0 < partial_result.n.sum() < expected.n.sum()
    assert_same_rows(to_pandas(job.read()), expected)


def test_scoring_reuses_fitted_models_after_restart(spark, run, feed, tmp_path):
    query = revisions.stream_pressure_scores
    output = str(tmp_path / "out")
    query(spark, feed.deliver(0), output)
    snapshot_path = feed.folder / "areas.parquet"
    pq.write_table(pq.read_table(snapshot_path)[:5], snapshot_path)
    assert_same_rows(
        to_pandas(query(spark, feed.deliver(1), output)), run(query), ["revision_id"]
    )


def test_file_from_higher_priority_root_replaces_loaded_file(
    spark, run, data_dir, tmp_path
):
    source = IncrementalSource(
        data_dir, tmp_path / "in", "metro_files", ("root_rank", "descending")
    )
    query = ingestion.stream_metro_files
    output = str(tmp_path / "out")
    query(spark, source.deliver(0), output)
    crash_after_next_merge(spark, query, source.deliver(1), output)
    assert_same_rows(to_pandas(query(spark, str(source.folder), output)), run(query))

    expected = run(ingestion.combine_metro_files).drop(columns="metro_name")
    actual = to_pandas(LoadedExtracts(spark, output).records())
    assert_same_rows(actual[expected.columns], expected, ["file_id", "record_no"])


def test_rows_without_a_code_are_reported(run, output_of, table):
    run(revisions.upsert_area_revisions)
    reported = pd.read_parquet(
        output_of(revisions.upsert_area_revisions) / "rows_without_code"
    )
    for source, df in [
        ("areas", table("areas")),
        ("revisions", table("area_revisions")),
    ]:
        expected_ids = df[~df.zcta5ce.str.contains("[0-9]{5}", na=False)].iloc[:, 0]
        assert sorted(reported[reported.source == source].id) == sorted(
            set(expected_ids)
        )

"""Tests that limit how often each study scans the areas table and intermediates derived from it."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameReader

from arealens.plans import equity, exploration, pressure, typology
from arealens.sources.tables import read_table

STUDIES = {
    "tradeoff": (7, exploration.run_tradeoff_study, ()),
    "equity": (10, equity.run_equity_study, ()),
    "pressure": (15, pressure.run_pressure_study, ("metros",)),
    "typology": (15, typology.run_typology_study, ("metros", "area_boundaries")),
}


@pytest.mark.parametrize(("budget", "study", "others"), STUDIES.values(), ids=STUDIES)
def test_study_stays_within_scan_budget(
    spark, small_dir, tmp_path, monkeypatch, budget, study, others
):
    tables = [read_table(spark, small_dir, name) for name in others]
    original_read = DataFrameReader.parquet
    scan_count = spark.sparkContext.accumulator(0.0)

    def read_and_count_scans(reader, path):
        df = original_read(reader, path)
        n_rows = df.count()

        def count_scans(batches):
            for batch in batches:
                scan_count.add(len(batch) / n_rows)
                yield batch

        return df.mapInArrow(count_scans, df.schema)

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_count_scans)
    study(read_table(spark, small_dir, "areas"), *tables, str(tmp_path)).collect()
    assert 0 < round(scan_count.value, 6) <= budget

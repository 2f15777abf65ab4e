"""Tests for overall statistics computed by merging per-group partial aggregates."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from arealens.operators import order_statistics
from arealens.operators.summaries import describe
from arealens.queries import exploration, profiles
from tests.comparing import assert_same_rows, to_pandas, collect_sorted_rows


def test_describe_rolls_up_one_grouping_key_within_another(frame, monkeypatch):
    monkeypatch.setattr(order_statistics, "MAX_EXACT_ROWS", 500)
    rng, n = np.random.default_rng(1), 4_000
    pdf = pd.DataFrame({"year": np.arange(n) % 2, "g": rng.choice(["a", "b", None], n)})
    pdf = pdf.assign(x=1e6 + rng.normal(size=n) + 3 * (pdf.g == "a"))
    pdf = pdf.assign(y=np.where(pdf.g == "a", np.nan, 0.1))
    groups = [*pdf.groupby(["year", "g"])]
    groups += [((year, None), group_pdf) for year, group_pdf in pdf.groupby("year")]
    expected = [
        (*key, name, column.count(), 100 * column.isna().mean(), *column.describe()[1:])
        for key, group_pdf in groups
        for name, column in group_pdf[["x", "y"]].items()
    ]
    actual = to_pandas(describe(frame(**pdf), ["x", "y"], ["year", "g"], overall="g"))
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns), rtol=1e-9)


def test_empty_input_still_returns_overall_rows(spark, small_dir, tmp_path):
    areas = pq.read_table(f"{small_dir}/areas.parquet")[:0]
    pq.write_table(areas, tmp_path / "areas.parquet")

    def run_query(query) -> list[tuple]:
        return collect_sorted_rows(query(spark, str(tmp_path)))

    measures = sorted(field.name for field in areas.schema if field.type == "double")
    assert run_query(profiles.describe_measures) == [
        (None, x, 0, *[None] * 8) for x in measures
    ]
    expected_counts = [(None, name, 0, 0) for name in sorted(areas.column_names)]
    assert run_query(profiles.approx_distinct_counts) == expected_counts
    correlations = run_query(exploration.correlation_matrix)
    assert [(metro, n, r) for metro, _, _, n, r in correlations] == [
        (None, 0, None)
    ] * 49
    assert run_query(exploration.mean_abs_correlation) == [(None, 0, None)]

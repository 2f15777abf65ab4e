"""Tests that the profile report limits table scans and its shared computations stay exact."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from arealens.operators import order_statistics
from arealens.operators.hypothesis import group_moments
from arealens.operators.profile_report import HISTOGRAM_BINS, profile
from tests.brute_force import without_infinities
from tests.counting import count_scans


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    columns = {
        "tied": rng.choice([0, 0.125, 7, np.nan, np.inf], 600),
        "whole": np.arange(600) ** 2 % 37,
        "distinct": rng.normal(100, size=600),
    }
    return pd.DataFrame(columns)


def test_histograms_and_frequent_values_have_same_scan_count(frame, rows):
    def count_section_scans(name: str) -> float:
        return count_scans(
            lambda df: profile(df)[name]().collect(), frame(**rows).coalesce(2)
        )

    assert count_section_scans("histograms") == count_section_scans("frequent_values")


def test_quartiles_and_histograms_weight_values_by_frequency(frame, rows, monkeypatch):
    monkeypatch.setattr(order_statistics, "MAX_EXACT_ROWS", 50)
    report = profile(frame(**rows).coalesce(2), minimal=True)
    variables = report["variables"]().toPandas().set_index("column_name")
    bins = report["histograms"]().toPandas().sort_values("bin").set_index("column_name")
    for name, column in without_infinities(rows).items():
        quartiles = variables.loc[name, ["q25", "q50", "q75"]]
        assert list(quartiles) == pytest.approx(
            list(column.quantile([0.25, 0.5, 0.75]))
        )
        assert list(bins.n_values[name]) == list(
            np.histogram(column.dropna(), HISTOGRAM_BINS)[0]
        )
        assert bins["mean"][name].to_numpy() == pytest.approx(column.mean())


def test_group_moments_map_to_correct_names_with_many_outcomes(frame):
    rng = np.random.default_rng(5)
    data = np.where(rng.random((60, 23)) < 0.2, np.nan, rng.normal(size=(60, 23)))
    pdf = pd.DataFrame(data).add_prefix("y").assign(g=list("abc") * 20)
    moments = group_moments(frame(**pdf), "g", list(pdf)[:-1]).collect()
    assert len({(row.outcome, row.label) for row in moments}) == len(moments) == 23 * 3
    for outcome, label, *stats in moments:
        sample = pdf[outcome][pdf.g == label].dropna()
        assert stats == pytest.approx(
            [20, len(sample), sample.mean(), len(sample) * sample.var(ddof=0)]
        )

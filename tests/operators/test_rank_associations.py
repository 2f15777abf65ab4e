"""Spearman's correlation and the corrected Cramér's V against pandas."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from arealens.operators import rank_correlation
from arealens.operators.associations import rank_associations
from arealens.queries import profiles
from tests.brute_force import safe_ratio, without_infinities
from tests.comparing import assert_same_rows, to_pandas


@pytest.fixture(scope="module")
def awkward() -> pd.DataFrame:
    random, n = np.random.default_rng(2), 3_000
    base = random.normal(size=n)
    rows = {
        "whole": base,
        "skewed": np.exp(9 * (base + random.normal(size=n))),
        "tied": np.where(
            random.random(n) < 0.2, np.nan, (base + random.normal(size=n)).round()
        ),
        "mostly zero": np.where(random.random(n) < 0.7, 0.0 * base, -base),
        "upper.half": np.where(base > 0, random.random(n), np.inf),
        "lower": np.where(base < 0, random.integers(3, size=n), np.nan),
        "sign": np.sign(base),
        "absent": np.nan,
    }
    return pd.DataFrame(rows)


def cramers_v(x: pd.Series, y: pd.Series) -> float:
    counts = pd.crosstab(x, y).to_numpy()
    n, (r, k) = counts.sum(), counts.shape
    if n < 2:
        return np.nan
    expected = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / n
    excess = ((counts - expected) ** 2 / expected).sum() / n - (r - 1) * (k - 1) / (
        n - 1
    )
    # An excess of exactly 0 comes out as rounding noise, which the root would magnify.
    excess *= excess > 1e-15
    return (
        safe_ratio(excess, min((r - 1) * (n - r), (k - 1) * (n - k)) / (n - 1)) ** 0.5
    )


def reference_associations(rows: pd.DataFrame) -> list[dict]:
    numbers = rows.select_dtypes("float").loc[:, lambda table: table.nunique() > 1]
    texts = rows.select_dtypes("object").loc[
        :, lambda table: table.nunique().between(2, 100)
    ]
    bins = np.floor(
        10 * (numbers - numbers.min()) / (numbers.max() - numbers.min())
    ).clip(upper=9)
    levels = texts.join(bins)
    ranked = numbers.corr("spearman")
    expected = []
    for a, b in combinations(sorted(levels), 2):
        method = "spearman" if a in numbers and b in numbers else "cramers_v"
        value = (
            ranked[a][b] if method == "spearman" else cramers_v(levels[a], levels[b])
        )
        pair = {
            "column_a": a,
            "column_b": b,
            "method": method,
            "n": len(rows[[a, b]].dropna()),
        }
        expected.append(pair | {"association": value})
    return expected


def test_ranks_across_many_chunks_and_ranges(frame, awkward, monkeypatch):
    monkeypatch.setattr(rank_correlation, "VALUES_PER_RANGE", 200)
    monkeypatch.setattr(rank_correlation, "RANKS_PER_CHUNK", 16_000)
    table = frame(**awkward).coalesce(2)
    plain = without_infinities(awkward)
    matrix = plain.corr("spearman")
    expected = [
        {
            "column_a": a,
            "column_b": b,
            "n": len(plain[[a, b]].dropna()),
            "r": matrix[a][b],
        }
        for a, b in combinations(plain, 2)
    ]
    found = to_pandas(rank_correlation.spearman(table, list(awkward)))
    assert_same_rows(found, expected, rtol=1e-12)
    (cuts,) = rank_correlation._sample_range_bounds(
        table.select("skewed"), len(awkward)
    )
    assert np.bincount(np.searchsorted(cuts, awkward.skewed)).max() < 400


def test_mixed_columns_are_found_from_the_schema(frame, awkward):
    rows = awkward.assign(
        Side=np.where(awkward.whole > 1, "a", np.where(awkward.whole > 0, "A", None)),
        hundred=(awkward.index % 100).astype(str),
        too_many=(awkward.index % 101).astype(str),
        constant="x",
    )
    found = rank_associations(frame(**rows, key=rows.index).coalesce(2), ids=["key"])
    assert_same_rows(
        to_pandas(found), reference_associations(without_infinities(rows)), atol=1e-9
    )
    assert rank_associations(frame(**rows).limit(0)).collect() == []


def test_profile_associations(run, table):
    expected = reference_associations(table("areas"))
    assert_same_rows(run(profiles.profile_associations), expected, atol=1e-9)

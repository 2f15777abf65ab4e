"""Tests for exact quantiles, ranking, sampling and segmentation, including multi-pass execution."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from arealens.operators import order_statistics, ranking, segmentation
from tests.comparing import assert_same_rows, to_pandas, collect_sorted_rows, values
from tests.odd_rows import INF, NAN

PROBS = [0, 0.2, 1 / 3, 0.5, 0.99, 1]


@pytest.fixture
def many_passes(monkeypatch):
    """Lower the row limit so a few thousand rows use the multi-pass path meant for large inputs."""
    monkeypatch.setattr(order_statistics, "MAX_EXACT_ROWS", 20)


@pytest.fixture(scope="module")
def awkward() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    groups = {
        "smooth": rng.normal(size=3_000),
        "narrow": 1e9 + rng.random(2_000) / 1e3,
        "tied": np.r_[np.full(1_500, 7.5), rng.integers(5, 10, 500)],
        "wide": rng.choice([-1, 1], 500) * 10 ** rng.uniform(-320, 307, 500),
        None: [-0.0, 0.0, 0.0, 5e-324],
    }
    pdf = pd.DataFrame(
        [(g, x) for g, xs in groups.items() for x in xs], columns=["g", "x"]
    )
    return pdf.assign(id=rng.permutation(len(pdf)) * 10**15 - 4 * 10**18)


def with_reference_ranks(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["x", "id"])
    groups = pdf.groupby("g", dropna=False)
    return pdf.assign(n=groups.x.transform("size"), rank_no=groups.cumcount() + 1)


def test_quantiles_match_numpy_on_edge_case_groups(frame, awkward, many_passes):
    edges = order_statistics.quantile_edges(
        frame(**awkward).repartition(5), "x", PROBS, ["g"]
    )
    rows = edges.collect()
    assert len(rows) == 5
    for group, n, quantiles in rows:
        xs = awkward.x[awkward.g.isna() if group is None else awkward.g == group]
        assert n == len(xs)
        assert quantiles == pytest.approx(
            np.quantile(xs, PROBS), rel=1e-12 if group == "wide" else 2e-15
        )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.floats(-1e6, 1e6) | st.sampled_from([1.0, NAN, INF, None]), max_size=60)
)
def test_quantiles_ignore_null_and_non_finite_values(frame, xs):
    xs = [0.5, *xs]
    (edges,) = order_statistics.quantile_edges(frame(x=xs), "x", PROBS).collect()
    finite_values = [x for x in xs if x is not None and np.isfinite(x)]
    assert edges.quantiles == pytest.approx(np.quantile(finite_values, PROBS), abs=1e-7)


def test_quantiles_are_empty_when_all_values_are_missing(frame):
    for exact in (True, False):
        assert order_statistics.quantile_edges(
            frame(x=[NAN, None]), "x", [0.5], exact=exact
        ).isEmpty()


def test_quantiles_reject_out_of_range_probabilities(twelve):
    with pytest.raises(ValueError, match="between 0 and 1"):
        order_statistics.quantile_edges(twelve, "x", [50])


def test_ranks_are_consecutive_across_partitions(spark, frame, awkward):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = to_pandas(ranking.rank_first(frame(**awkward), "x", "id", ["g"]))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(ranked, with_reference_ranks(awkward), ["id"])


def test_tiers_break_ties_by_id(frame, awkward, many_passes):
    tiers = to_pandas(
        segmentation.rank_tiers(frame(**awkward), "x", "id", ["g"], labels="abc")
    )
    ranked = with_reference_ranks(awkward)
    tier_indices = (
        np.ceil(3 * (ranked.rank_no - 1) / (ranked.n - 1)).clip(lower=1).astype(int) - 1
    )
    assert_same_rows(
        tiers, awkward.assign(tier=tier_indices.map("abc".__getitem__)), ["id"]
    )


def test_tier_sizes(frame):
    df = frame(g=[1] + [5] * 5 + [7] * 7, id=range(13))
    sizes = (
        segmentation.rank_tiers(df, "g", "id", ["g"], labels="abc")
        .groupBy("g", "tier")
        .count()
    )
    assert [count for _, _, count in collect_sorted_rows(sizes)] == [
        1,
        2,
        1,
        2,
        3,
        2,
        2,
    ]


def test_quantile_bin_sizes_differ_from_ntile(frame):
    binned_df = segmentation.quantile_bins(frame(x=[*range(1, 59), None]), "x", "abcde")
    sizes = dict(collect_sorted_rows(binned_df.groupBy("bin_label").count()))
    assert sizes == {None: 1, "a": 12, "b": 11, "c": 12, "d": 11, "e": 12}


def test_duplicate_edges_leave_bins_empty_or_raise_in_strict_mode(frame):
    df = frame(x=[1, 1, 1, 1, 2, 3])
    edges = segmentation.bin_edges(df, "x", 5)
    binned_df = segmentation.quantile_bins(df, "x", "abcde", edges=edges)
    assert values(binned_df, "bin_no") == [1, 1, 1, 1, 4, 5]
    with pytest.raises(ValueError, match="repeat"):
        segmentation.quantile_bins(df, "x", "abcde", edges=edges, strict=True)


def test_composite_index(twelve):
    pdf = to_pandas(segmentation.composite_index(twelve, ["w", "y"], "x")).sort_values(
        "index"
    )
    z_scores = (pdf[["w", "y"]] - pdf[["w", "y"]].mean()) / pdf[["w", "y"]].std(ddof=0)
    np.testing.assert_allclose(pdf["index"], z_scores.sum(axis=1))
    assert list(pdf.tier) == ["Low"] * 4 + ["Medium"] * 4 + ["High"] * 4


def test_quadrants_classify_median_values_as_low(frame):
    shares_df = segmentation.quadrant_shares(
        frame(x=[1, 2, 3, None], y=[3, 2, 1, 2]), "x", "y"
    )
    counts = dict(collect_sorted_rows(shares_df.select("quadrant", "n_rows")))
    assert counts == {"both_high": 0, "y_high": 1, "x_high": 1, "neither_high": 1}


def test_sample_depends_on_seed_but_not_partitioning(spark, many_passes):
    df = spark.range(5_000)
    sample = collect_sorted_rows(ranking.sample_n(df, 700, "id"))
    assert len(sample) == 700
    repartitioned_df = df.repartition(3).sortWithinPartitions(-df.id)
    assert collect_sorted_rows(ranking.sample_n(repartitioned_df, 700, "id")) == sample
    assert collect_sorted_rows(ranking.sample_n(df, 700, "id", seed=1)) != sample


def test_top_k_per_group(twelve):
    top_df = ranking.top_k(twelve, [desc("w"), "x"], 2, ["g"]).select(
        "g", "rank_no", "x"
    )
    assert [x for _, _, x in collect_sorted_rows(top_df)] == [3, 1, 6, 8, 12, 11]

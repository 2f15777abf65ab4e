"""Tests for k-means and silhouette scores, mainly on groups aggregated into grid cells."""

from __future__ import annotations

from importlib import import_module

import numpy as np
import pandas as pd
import pytest

from arealens.operators import clustering
from arealens.operators.clustering import grid
from arealens.operators.scaling import zscore
from arealens.runtime.iteration import ConvergenceError
from tests import brute_force
from tests.comparing import to_pandas, collect_sorted_rows, values
from tests.counting import count_scans

RAW_FEATURES = list("abcde")
SCALED_FEATURES = [f"{name}_std" for name in RAW_FEATURES]


@pytest.fixture(scope="module")
def clouds() -> pd.DataFrame:
    rng, size = np.random.default_rng(4), 6_000
    noise = rng.normal(size=(size, 5))
    labels = rng.integers(3, size=size)
    blobs = noise + 3 * np.eye(5)[labels]
    groups = {
        "blobs": blobs,
        "shapeless": np.exp(noise),
        "copies": blobs * (np.arange(size) % 3 > 0)[:, None],
        "one_far_point": np.r_[blobs[1:], [[1e5] * 5]],
        "square": np.c_[
            np.arange(size) % 2, np.arange(size) // 2 % 2, np.zeros((size, 3))
        ]
        / 10,
    }
    group_pdfs = [
        pd.DataFrame(points, columns=RAW_FEATURES).assign(g=g, label=labels)
        for g, points in groups.items()
    ]
    return pd.concat(group_pdfs, ignore_index=True).reset_index(names="id")


@pytest.fixture
def few_cells(monkeypatch):
    """Lower the cell budget so a few thousand points trigger large-scale grid aggregation."""
    monkeypatch.setattr(grid, "MIN_CELLS", 4_096)


def fit_and_assign_clusters(df):
    scaled_df = zscore(df, RAW_FEATURES, ["g"])
    model = clustering.kmeans(scaled_df, SCALED_FEATURES, 3, ["g"])
    assert set(values(model.table, "converged")) == {True}
    return to_pandas(clustering.assign_clusters(scaled_df, model)).sort_values(
        "id", ignore_index=True
    )


def test_large_groups_converge_to_same_labels_regardless_of_partitioning(
    frame, clouds, few_cells
):
    result = fit_and_assign_clusters(frame(**clouds))
    assert len(result) == len(clouds)
    for _, pdf in result.groupby("g"):
        points = pdf[SCALED_FEATURES].to_numpy()
        centroids = pdf.groupby("cluster_id")[SCALED_FEATURES].mean()
        distances = brute_force.distances(points, centroids.to_numpy())
        assert list(centroids.index) == [0, 1, 2]
        assert (pdf.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.995
        assert (pdf.distance**2).sum() <= 1.1 * brute_force.best_inertia(
            points, 3, runs=3
        )
    shuffled_df = frame(**clouds.sample(frac=1, random_state=0)).repartition(7)
    assert fit_and_assign_clusters(shuffled_df).cluster_id.equals(result.cluster_id)


def test_kmeans_finds_clusters_when_all_points_share_a_cell(frame, clouds, monkeypatch):
    monkeypatch.setattr(grid, "MIN_CELLS", 1)
    result = fit_and_assign_clusters(frame(**clouds[clouds.g == "blobs"][:300]))
    assert result.cluster_id.value_counts().min() > 50


def test_kmeans_skips_groups_with_fewer_than_k_distinct_points(frame):
    df = frame(g=list("aaaabbbb"), x=[1, 1, 2, 2, 1, 2, 3, 3])
    model = clustering.kmeans(df, ["x"], [2, 3], ["g"])
    assert collect_sorted_rows(model.table.select("g", "k")) == [
        ("a", 2),
        ("b", 2),
        ("b", 3),
    ]
    assert collect_sorted_rows(clustering.elbow(model).drop("centers"))[1] == (
        "b",
        2,
        4,
        0.25,
        0.5,
    )


def test_silhouette_uses_unsquared_distances(twelve):
    (row,) = clustering.silhouette(twelve, ["x", "y"], "g").collect()
    assert row == pytest.approx((12, 3, 0.370181), abs=1e-6)


def test_silhouette_of_large_groups_approximates_exact_score(frame, clouds, few_cells):
    scaled_df = zscore(frame(**clouds), RAW_FEATURES, ["g"])
    scores = dict(
        clustering.silhouette(scaled_df, SCALED_FEATURES, "label", ["g"])
        .select("g", "silhouette")
        .collect()
    )
    for group, pdf in to_pandas(scaled_df).groupby("g"):
        expected = brute_force.silhouette(pdf[SCALED_FEATURES].to_numpy(), pdf.label)
        assert scores[group] == pytest.approx(expected, abs=0.005), group


def test_silhouette_error_bound_holds_on_heavy_tails_with_coarse_initial_tree(
    frame, monkeypatch
):
    group_pdfs = []
    for seed in (1, 2):
        rng = np.random.default_rng(seed)
        labels = rng.integers(3, size=7_000)
        points = rng.standard_cauchy((7_000, 5)) + 3 * np.eye(5)[labels]
        group_pdfs.append(
            pd.DataFrame(points, columns=RAW_FEATURES).assign(g=seed, label=labels)
        )
    points = zscore(frame(**pd.concat(group_pdfs)), RAW_FEATURES, ["g"])
    groups = to_pandas(points).groupby("g")
    expected = [
        brute_force.silhouette(pdf[SCALED_FEATURES].to_numpy(), pdf.label)
        for _, pdf in groups
    ]
    module = import_module(clustering.silhouette.__module__)
    monkeypatch.setattr(module, "ROWS_PER_SLICE", 2_000)
    for initial_parts in (module.FIRST_PARTS, 100):
        monkeypatch.setattr(module, "FIRST_PARTS", initial_parts)
        scores = collect_sorted_rows(
            clustering.silhouette(points, SCALED_FEATURES, "label", ["g"])
        )
        assert [row[-1] for row in scores] == pytest.approx(expected, abs=0.02)
    with pytest.raises(ConvergenceError, match="'g': 1"):
        clustering.silhouette(points, SCALED_FEATURES, "label", ["g"], max_passes=1)


def test_kmeans_raises_when_not_converged(frame, clouds, monkeypatch):
    monkeypatch.setattr(grid, "MIN_CELLS", 1)
    with pytest.raises(ConvergenceError, match="'g': 'blobs'"):
        clustering.kmeans(frame(**clouds[:300]), RAW_FEATURES, 3, ["g"], max_passes=1)


def test_kmeans_scans_input_three_times_regardless_of_iteration_count(
    frame, clouds, monkeypatch
):
    monkeypatch.setattr(grid, "MIN_CELLS", 1)
    input_df = frame(**clouds[:300]).coalesce(2)
    assert (
        count_scans(
            lambda df: clustering.kmeans(df, RAW_FEATURES, 2, tolerance=0.1), input_df
        )
        == 3
    )

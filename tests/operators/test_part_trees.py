"""Tests that silhouette bounds hold, need few distance computations and avoid shuffling rows."""

from __future__ import annotations

from importlib import import_module

import numpy as np
import pytest

from arealens.operators import clustering
from arealens.operators.clustering.part_trees import PartitionTree, build_tree
from tests import brute_force

RANDOM = np.random.default_rng(6)
LABELS = RANDOM.integers(4, size=3_000)
POINT_CLOUDS = {
    "blobs": RANDOM.normal(size=(3_000, 5)) * [2, 1, 1, 0.5, 0.2]
    + 5 * np.eye(5)[LABELS],
    "heavy tails": RANDOM.standard_cauchy((3_000, 5)) + LABELS[:, None],
    "line": np.outer(RANDOM.normal(size=3_000) + LABELS, [1, -2, 3]),
    "one feature": RANDOM.exponential(size=(3_000, 1)) * (1 + LABELS[:, None]),
    "lattice": RANDOM.integers(3, size=(3_000, 4)) + 1e6,
}


@pytest.mark.parametrize("shape", POINT_CLOUDS)
def test_bounds_contain_exact_score_at_every_interval_width(shape):
    points = POINT_CLOUDS[shape]
    exact = brute_force.silhouette(POINT_CLOUDS[shape], LABELS)
    ones = np.ones(len(points))
    tree = PartitionTree(
        build_tree(points, ones, 0 * ones, LABELS, 3_000), points.shape[1]
    )
    for width in (1, 0.04, 0.002):
        sums = [
            tree.score(points[LABELS == label], ones, label, width)[0]
            for label in range(4)
        ]
        low, estimate, high = np.sum(sums, axis=0) / len(points)
        assert low - 1e-7 <= min(exact, estimate) <= max(exact, estimate) <= high + 1e-7
        assert high - low <= width


@pytest.mark.parametrize("broadcast", [True, False])
def test_scoring_computes_few_distances_with_or_without_broadcast(
    frame, monkeypatch, broadcast
):
    module = import_module(clustering.silhouette.__module__)
    monkeypatch.delattr(module, "_score_in_slices" if broadcast else "_score_in_place")
    monkeypatch.setattr(module, "MAX_SHARED_BYTES", broadcast * module.MAX_SHARED_BYTES)
    monkeypatch.setattr(module, "ROWS_PER_SLICE", 2_000)
    indices_with_duplicates = np.r_[:3_000, :500]
    points = POINT_CLOUDS["blobs"][indices_with_duplicates]
    labels = LABELS[indices_with_duplicates]
    df = frame(**dict(zip("abcde", points.T)), label=labels).coalesce(2)
    (bounds,) = module.silhouette_bounds(df, list("abcde"), "label").collect()
    assert (
        bounds.low
        <= brute_force.silhouette(points, labels)
        <= bounds.high
        <= bounds.low + 0.04
    )
    assert bounds.n == 3_500 and bounds.distances < 600


@pytest.mark.parametrize("broadcast", [True, False])
def test_large_group_of_adjacent_clusters_is_scored_in_one_pass(
    frame, monkeypatch, broadcast
):
    module = import_module(clustering.silhouette.__module__)
    monkeypatch.setattr(module, "MAX_SHARED_BYTES", broadcast * module.MAX_SHARED_BYTES)
    monkeypatch.setattr(module, "ROWS_PER_SLICE", 500)
    points = np.random.default_rng(7).normal(size=(10_000, 5)) * [1, 1, 1, 0.7, 0.5]
    labels = (points[:, :3] > 0) @ [1, 2, 4]
    df = frame(**dict(zip("abcde", points.T)), label=labels).coalesce(2)
    (bounds,) = module.silhouette_bounds(
        df, list("abcde"), "label", max_passes=1
    ).collect()
    assert (
        bounds.low
        <= brute_force.silhouette(points, labels)
        <= bounds.high
        <= bounds.low + 0.04
    )
    assert bounds.n == 10_000

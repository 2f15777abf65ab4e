"""Check k-means invariants, then use the cluster labels to validate the downstream queries."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from arealens.queries import typology
from tests import brute_force
from tests.brute_force import (
    BASELINE_TERMS,
    BURDEN,
    COMMUTE,
    SHARES,
    TRANSIT,
    Ols,
    complete_groups,
)
from tests.comparing import assert_same_rows

FEATURES = [BURDEN, COMMUTE, TRANSIT, "pct_car", "median_income"]
SCORES = [f"z_{feature}" for feature in FEATURES]
CLUSTER = ["metro_key", "cluster_id"]
SEGMENTS = ["Low", "Medium", "High"]


@pytest.fixture(scope="module")
def points(areas) -> pd.DataFrame:
    rows = areas.dropna(subset=FEATURES)
    by_metro = rows.groupby("metro_key")
    return rows.assign(
        **{f"z_{f}": by_metro[f].transform(brute_force.zscores) for f in FEATURES}
    )


@pytest.fixture(scope="module")
def typed(run, points) -> pd.DataFrame:
    labels = run(typology.metro_kmeans).sort_values("row_id")
    return points.merge(labels, on=["row_id", "metro_key"], how="right")


def with_dummy_columns(
    rows: pd.DataFrame, col: str, prefix: str, levels
) -> tuple[pd.DataFrame, list[str]]:
    terms = {f"{prefix}={level}": 1.0 * (rows[col] == level) for level in levels}
    terms |= {f"commute:{name}": dummy * rows[COMMUTE] for name, dummy in terms.items()}
    return rows.assign(**terms), list(terms)


@pytest.fixture(scope="module")
def ladders(typed) -> dict[str, dict[str, Ols]]:
    fits = {}
    for metro, rows in complete_groups(typed, ["total_pop", *SHARES]):
        k = typed[typed.metro_key == metro].cluster_id.nunique()
        rows, terms = with_dummy_columns(rows, "cluster_id", "cluster", range(1, k))
        fits[metro] = {
            "baseline": Ols(rows, BASELINE_TERMS),
            "cluster_interaction": Ols(rows, [*BASELINE_TERMS, *terms]),
            "race_interaction": Ols(rows, [*BASELINE_TERMS, *terms, *SHARES]),
        }
    return fits


def test_kmeans_converges_with_near_optimal_inertia(typed, points, table):
    k_by_metro = table("metros").set_index("metro_key").k_chosen
    best_inertia = 0.0
    for metro, metro_points in points.groupby("metro_key"):
        k = int(k_by_metro[metro]) if k_by_metro.get(metro) in range(2, 9) else 4
        rows = typed[typed.metro_key == metro]
        if len(metro_points.drop_duplicates(FEATURES)) < k:
            assert rows.empty
            continue
        assert sorted(rows.row_id) == sorted(metro_points.row_id)
        assert set(rows.cluster_id) == set(range(k))
        assert rows.groupby(FEATURES).cluster_id.nunique().max() == 1
        centroids = rows.groupby("cluster_id")[SCORES].mean().to_numpy()
        distances = brute_force.distances(rows[SCORES].to_numpy(), centroids)
        assigned_distances = distances[np.arange(len(rows)), rows.cluster_id]
        np.testing.assert_allclose(
            rows.distance, assigned_distances, rtol=0, atol=1e-10
        )
        assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.99
        best_inertia += brute_force.best_inertia(rows[SCORES].to_numpy(), k)
    assert (typed.distance**2).sum() <= 1.05 * best_inertia


def test_cluster_centers(run, typed):
    sizes = typed.metro_key.value_counts()
    expected = [
        {
            "metro_key": metro,
            "cluster_id": cluster,
            "n_areas": len(rows),
            "n_points": sizes[metro],
        }
        | dict(zip(FEATURES, rows[SCORES].mean()))
        for (metro, cluster), rows in typed.groupby(CLUSTER)
    ]
    assert_same_rows(run(typology.cluster_centers), expected)


def test_cluster_count_sweep(run, points):
    sweep = run(typology.cluster_count_sweep)
    metro_features = {
        metro: rows[SCORES].to_numpy() for metro, rows in points.groupby("metro_key")
    }
    n_distinct = {
        metro: len(np.unique(features, axis=0))
        for metro, features in metro_features.items()
    }
    expected_keys = [
        (metro, k)
        for metro in metro_features
        for k in range(2, 9)
        if k < n_distinct[metro]
    ]
    assert sorted(zip(sweep.metro_key, sweep.k)) == expected_keys
    for row in sweep.itertuples():
        features = metro_features[row.metro_key]
        distances = brute_force.distances(features, np.stack(row.centers))
        labels = distances.argmin(axis=1)
        nearest = distances.min(axis=1)
        assert (row.n, len(row.centers), len(set(labels))) == (
            len(features),
            row.k,
            row.k,
        )
        assert (row.distortion, row.inertia) == pytest.approx(
            (nearest.mean(), nearest @ nearest)
        )
        assert row.silhouette == pytest.approx(
            brute_force.silhouette(features, labels), abs=0.01
        )
    for k in (2, 8):
        rows = sweep[sweep.k == k]
        best_inertia = sum(
            brute_force.best_inertia(metro_features[metro], k)
            for metro in rows.metro_key
        )
        assert rows.inertia.sum() <= 1.1 * best_inertia


def test_segment_silhouette(run, points):
    expected = [
        {
            "metro_key": metro,
            "n": len(rows),
            "n_labels": rows.income_segment.nunique(),
            "silhouette": brute_force.silhouette(
                rows[SCORES].to_numpy(), rows.income_segment
            ),
        }
        for metro, rows in points[points.income_segment.isin(SEGMENTS)].groupby(
            "metro_key"
        )
    ]
    assert_same_rows(run(typology.segment_silhouette), expected, atol=0.01)


def test_cluster_race_boxplot_stats(run, typed):
    expected = [
        dict(zip(CLUSTER, key))
        | {"share_name": share}
        | brute_force.boxplot_stats(rows[share])
        for key, rows in typed.groupby(CLUSTER)
        for share in SHARES
    ]
    assert_same_rows(run(typology.cluster_race_boxes), expected)


def test_nested_model_metrics(run, ladders):
    expected = [
        {"metro_key": metro, "model": name, "n": fit.n, "design_rank": fit.rank}
        | {
            "r2": fit.r2,
            "adj_r2": fit.adj_r2,
            "aic": fit.aic,
            "baseline_r2": fits["baseline"].r2,
        }
        for metro, fits in ladders.items()
        for name, fit in fits.items()
    ]
    assert_same_rows(run(typology.cluster_model_ladder), expected)


def test_nested_model_residual_diagnostics(run, output_of, ladders, typed):
    fits = [
        ({"metro_key": metro, "model": name}, fit)
        for metro, nested_models in ladders.items()
        for name, fit in nested_models.items()
    ]
    expected = [key | brute_force.residual_tests(fit) for key, fit in fits]
    assert_same_rows(run(typology.cluster_residual_tests), expected, atol=1e-9)
    output_dir = output_of(typology.cluster_residual_tests)
    assert_same_rows(
        pd.read_parquet(output_dir / "labels"), typed[["row_id", *CLUSTER]]
    )
    coefficients = pd.read_parquet(output_dir / "model_coefficients").set_index(
        ["metro_key", "model"]
    )
    key, fit = max(fits, key=lambda pair: (pair[1].n, pair[1].rank))
    assert_same_rows(coefficients.loc[[tuple(key.values())]], fit.coef_rows())


def test_aligned_cluster_coefficients(run, ladders):
    fits = {
        metro: nested_models["race_interaction"]
        for metro, nested_models in ladders.items()
    }
    expected = [
        {"metro_key": metro, "term": term, "in_model": term in fit.terms}
        | {"coef": fit.of(term) if term in fit.terms else None}
        for term in {term for fit in fits.values() for term in fit.terms}
        for metro, fit in fits.items()
    ]
    assert_same_rows(run(typology.cluster_coefficient_comparison), expected)


def test_segment_interaction_model(run, areas):
    fits = {}
    for metro, rows in complete_groups(
        areas[areas.income_segment.isin(SEGMENTS)], [BURDEN, *BASELINE_TERMS]
    ):
        baseline, *others = [
            segment for segment in SEGMENTS if segment in set(rows.income_segment)
        ]
        rows, terms = with_dummy_columns(rows, "income_segment", "segment", others)
        fits[metro, baseline] = Ols(rows, [*BASELINE_TERMS, *terms])
    expected = [
        {
            "metro_key": metro,
            "term": term,
            "coef": fit.of(term) if term in fit.terms else None,
        }
        | {"n": fit.n, "baseline_segment": baseline}
        for term in {term for fit in fits.values() for term in fit.terms}
        for (metro, baseline), fit in fits.items()
    ]
    assert_same_rows(run(typology.segment_interaction_model), expected)


def test_cluster_map_layer(run, output_of, areas, typed, table):
    join_keys = ["district_id", "code"]
    keyed_areas, boundaries = (
        rows.assign(code=rows[col].str.extract("([0-9]{5})")[0]).dropna(subset="code")
        for rows, col in [(areas, "zcta5ce"), (table("area_boundaries"), "zcta5ce20")]
    )
    matched = keyed_areas.drop_duplicates(join_keys, keep=False).merge(
        boundaries.drop_duplicates(join_keys, keep=False)
    )
    labels = matched.row_id.map(typed.set_index("row_id").cluster_id)
    expected = matched[[*join_keys, "row_id", "metro_key", "geometry_wkb"]]
    expected = expected.assign(clustered=labels.notna(), cluster_id=labels)
    assert_same_rows(run(typology.cluster_map_layer), expected, join_keys)

    reported = pd.read_parquet(output_of(typology.cluster_map_layer) / "repeated_keys")
    duplicate_keys = pd.concat(
        rows[rows.duplicated(join_keys)][join_keys]
        for rows in (keyed_areas, boundaries)
    )
    assert_same_rows(reported[join_keys], duplicate_keys.drop_duplicates())


def test_typology_study(run, output_of, typed):
    phrases = {
        BURDEN: ("low rent burden", "high rent burden"),
        COMMUTE: ("short commutes", "long commutes"),
        TRANSIT: ("low transit access", "high transit access"),
        "median_income": ("lower income", "higher income"),
    }
    medians = typed.groupby("metro_key")[list(phrases)].median()
    expected = []
    for (metro, cluster), rows in typed.groupby(CLUSTER):
        means = rows[[*FEATURES, *SHARES]].mean()
        descriptors = [
            pair[int(means[col] > medians[col][metro] + 1e-10)]
            for col, pair in phrases.items()
        ]
        if means[SHARES].notna().any():
            descriptors.append(means[SHARES].idxmax().replace("pct_", "majority "))
        profile = {
            "metro_key": metro,
            "cluster_id": cluster,
            "n_areas": len(rows),
            **means,
        }
        expected.append(profile | {"description": ", ".join(descriptors)})
    assert_same_rows(run(typology.typology_study), expected)

    output_dir = output_of(typology.typology_study)
    for name, query in {
        "labels": typology.metro_kmeans,
        "centers": typology.cluster_centers,
        "cluster_map": typology.cluster_map_layer,
    }.items():
        written = pd.read_parquet(output_dir / name).drop(
            columns="geometry_wkb", errors="ignore"
        )
        assert_same_rows(written, run(query)[written.columns])
    assert len(pd.read_parquet(output_dir / "sweep")) == len(
        run(typology.cluster_count_sweep)
    )

"""Test estimates, sampling, densities and the exploratory model against brute-force references."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from arealens.plans.columns import MEASURES
from arealens.queries import exploration, missing, profiles
from tests import brute_force
from tests.brute_force import (
    BURDEN,
    COMMUTE,
    CORE_MEASURES,
    TRANSIT,
    Ols,
    complete_groups,
)
from tests.comparing import assert_same_rows, read_csv_folder

TERMS = [COMMUTE, TRANSIT, "zori"]


def per_metro_and_overall(areas: pd.DataFrame) -> dict:
    return {None: areas} | dict(list(areas.groupby("metro_key")))


def test_approx_quantile_rank_error_is_within_half_percent(run, areas):
    groups = per_metro_and_overall(areas)
    result = run(profiles.approx_measure_quantiles)
    assert len(result) == 7 * sum(
        df[list(MEASURES)].count().gt(0).sum() for df in groups.values()
    )
    for row in result.itertuples():
        values = groups[row.metro_key][row.column_name].to_numpy()
        probability = row.pct_level / 100
        assert row.n == np.isfinite(values).sum()
        assert (values < row.estimate).sum() <= (probability + 0.005) * row.n + 1
        assert (values <= row.estimate).sum() >= max(
            (probability - 0.005) * row.n - 1, 1
        )
    ordered = result.sort_values("pct_level").groupby(
        ["metro_key", "column_name"], dropna=False
    )
    assert ordered.estimate.is_monotonic_increasing.all()


def test_approx_distinct_counts_are_within_five_percent(run, table):
    groups = per_metro_and_overall(table("areas"))
    result = run(profiles.approx_distinct_counts)
    assert len(result) == len(groups) * len(table("areas").columns)
    for row in result.itertuples():
        values = groups[row.metro_key][row.column_name]
        assert row.n_non_null == values.count()
        assert row.n_unique == pytest.approx(values.nunique(), rel=0.05)


def test_profile_report(run, output_of, areas):
    variables = run(profiles.profile_report).set_index("column_name")
    output_dir = output_of(profiles.profile_report)
    assert variables.n_unique.to_dict() == areas[variables.index].nunique().to_dict()
    assert variables.n_zeros[TRANSIT] == (areas[TRANSIT] == 0).sum()
    assert variables.alerts["row_id"] == "unique"
    assert "high_cardinality" in variables.alerts["zcta5ce"]

    top_values = pd.read_parquet(output_dir / "frequent_values").query(
        "column_name == 'metro_key'"
    )
    assert list(top_values.sort_values("rank_no").n_rows) == list(
        areas.metro_key.value_counts()[:10]
    )
    extremes = pd.read_parquet(output_dir / "extreme_values").query(
        "column_name == 'zori' and end == 'largest'"
    )
    assert (
        sorted(extremes.value.astype(float))
        == sorted(areas.zori.dropna().unique())[-10:]
    )

    associations = (
        pd.read_parquet(output_dir / "associations")
        .set_index(["column_a", "column_b"])
        .strength
    )
    assert associations[COMMUTE, BURDEN] == pytest.approx(
        areas[COMMUTE].corr(areas[BURDEN])
    )
    burden_df = areas.dropna(subset=BURDEN)
    eta_squared = (
        burden_df.groupby("metro_key")[BURDEN].transform("mean").var()
        / burden_df[BURDEN].var()
    )
    assert associations["metro_key", BURDEN] == pytest.approx(math.sqrt(eta_squared))

    pair_counts = (
        pd.read_parquet(output_dir / "interactions")
        .groupby(["column_x", "column_y"])
        .n_rows.sum()
    )
    assert len(pair_counts) == math.comb(len(MEASURES), 2)
    assert pair_counts[BURDEN, "zori"] == len(areas.dropna(subset=[BURDEN, "zori"]))


def test_sample_has_exact_size_and_is_uniform(spark, data_dir, areas):
    sample = brute_force.without_infinities(
        exploration.sample_areas(spark, data_dir).toPandas()
    )
    sample_size = min(5_000, len(areas))
    assert sorted(sample.draw_no) == list(range(1, sample_size + 1))
    in_sample = areas.row_id.isin(sample.row_id)
    assert_same_rows(
        sample.drop(columns="draw_no"), areas[in_sample][sample.columns[1:]], ["row_id"]
    )
    for grouping in (areas.metro_key, 10 * areas.index // len(areas)):
        expected = in_sample.groupby(grouping).size() * sample_size / len(areas)
        assert (
            (in_sample.groupby(grouping).sum() - expected).abs()
            <= 5 * np.sqrt(expected) + 3
        ).all()


def test_sample_per_metro(run, areas):
    sample = run(exploration.sample_per_metro)
    candidates = areas.dropna(subset=CORE_MEASURES, how="all")
    assert set(sample.metro_key) == set(candidates.metro_key)
    for metro, df in candidates.groupby("metro_key"):
        metro_sample = sample[sample.metro_key == metro]
        assert sorted(metro_sample.draw_no) == list(range(1, min(1_500, len(df)) + 1))
        assert set(metro_sample.sampled) == {len(df) > 1_500}
        in_sample = df.row_id.isin(metro_sample.row_id).to_numpy()
        assert_same_rows(
            metro_sample[metro_sample.columns[3:]],
            df[in_sample][metro_sample.columns[3:]],
            ["row_id"],
        )
        if len(df) > 1_500:
            assert all(
                90 <= chunk.sum() <= 210 for chunk in np.array_split(in_sample, 10)
            )


def test_burden_summary_and_boxplot_stats(run, areas):
    burdens = {metro: df[BURDEN] for metro, df in per_metro_and_overall(areas).items()}
    summary = [
        {"metro_key": metro, "n": values.count(), "mean": values.mean()}
        | {
            "median": values.quantile(),
            "std": values.std(),
            "missing_pct": 100 * values.isna().mean(),
        }
        for metro, values in burdens.items()
    ]
    assert_same_rows(run(exploration.burden_summary), summary)
    del burdens[None]
    box_stats = [
        {"metro_key": metro} | brute_force.boxplot_stats(values)
        for metro, values in burdens.items()
    ]
    assert_same_rows(run(exploration.burden_box_stats), box_stats)


def test_missing_bands_match_missing_matrix_means(run):
    matrix = run(missing.missing_matrix)
    ids = matrix.pop("response_id")
    bands = (100 * (ids - ids.min()) // np.ptp(ids) + 1).clip(upper=100)
    long_df = matrix.assign(band=bands).melt("band", var_name="column_name")
    rates = long_df.groupby(["band", "column_name"]).value.agg(
        n_rows="size", missing_rate="mean"
    )
    assert_same_rows(run(missing.missing_bands), rates.reset_index())


def test_commute_density_approximates_exact_kde(run, areas):
    curves = run(exploration.commute_density).sort_values("grid_no")
    grid = np.linspace(areas[COMMUTE].min(), areas[COMMUTE].max(), 200)
    non_constant_groups = [
        (key, df) for key, df in areas.groupby("metro_key") if df[COMMUTE].nunique() > 1
    ]
    assert len(curves) == 200 * len(non_constant_groups)
    for metro, df in non_constant_groups:
        curve = curves[curves.metro_key == metro]
        values = df[COMMUTE].dropna().to_numpy()
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
        exact_density = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
        assert set(curve.n) == {len(values)}
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(curve.grid_value, grid)
        np.testing.assert_allclose(
            curve.density, exact_density, atol=0.002 * exact_density.max()
        )


def test_measure_and_residual_densities_approximate_exact_kde(run, areas):
    series = {
        (metro, name): df[name].dropna().to_numpy()
        for metro, df in per_metro_and_overall(areas).items()
        for name in [*CORE_MEASURES, "pct_rent_burden_30", "pct_rent_burden_50"]
        if df[name].nunique() > 1
    }
    series[None, "residual"] = Ols(
        areas.dropna(subset=[BURDEN, *TERMS]), TERMS
    ).residuals
    curves = run(exploration.measure_densities).sort_values("grid_no")
    assert len(curves) == 200 * len(series)
    for (_, name), curve in curves.groupby(["metro_key", "column_name"], dropna=False):
        metro = curve.metro_key.iloc[0]
        values = series[metro, name]
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        margin = 0 if metro is None else 3 * bandwidth
        grid = np.linspace(values.min() - margin, values.max() + margin, 200)
        kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
        exact_density = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
        assert set(curve.n) == {len(values)}
        np.testing.assert_allclose(curve.grid_value, grid, atol=1e-9)
        np.testing.assert_allclose(
            curve.density, exact_density, atol=0.005 * exact_density.max()
        )


def test_quadrant_captions(run):
    df = run(exploration.quadrant_captions).merge(
        run(exploration.tradeoff_study), how="outer"
    )
    assert df.heading.equals(df.quadrant.str.replace("_", " ").str.title())
    assert df.chart_name.str.fullmatch(r"\w*").all()
    caption_pcts = df.caption.str.extract(r"^\w{0,3}: (.*)%$")[0].astype(float)
    np.testing.assert_allclose(caption_pcts, df.pct, atol=0.0501)


def test_trend_lines(run, areas):
    expected = []
    for predictor in (COMMUTE, TRANSIT):
        for metro, df in complete_groups(areas, [BURDEN, predictor], min_n=6):
            fit, x = Ols(df, [predictor]), df[predictor]
            fit_stats = {
                "slope": fit.coef[1],
                "intercept": fit.coef[0],
                "r": x.corr(df[BURDEN]) if fit.rank == 2 and fit.tss else math.nan,
                "r2": fit.r2,
                "slope_std_err": fit.std_err[1],
                "p_value": fit.p_value(predictor),
            }
            expected.append(
                {"metro_key": metro, "predictor": predictor, "n": fit.n}
                | (fit_stats if fit.rank == 2 else dict.fromkeys(fit_stats))
                | {"x_min": x.min(), "x_max": x.max()}
            )
    assert_same_rows(run(exploration.metro_trend_lines), expected)


def test_exploratory_model(run, output_of, areas):
    fit = Ols(areas.dropna(subset=[BURDEN, *TERMS]), TERMS)
    fit_stats = {"n": fit.n, "r2": fit.r2, "adj_r2": fit.adj_r2, "f_stat": fit.f_stat}
    expected = [
        row | fit_stats | {"f_pvalue": fit.f_pvalue()} for row in fit.coef_rows()
    ]
    assert_same_rows(run(exploration.exploratory_study), expected)

    output_dir = output_of(exploration.exploratory_study)
    assert len(read_csv_folder(output_dir / "combined.csv", dtype=str)) == len(areas)
    assert read_csv_folder(output_dir / "commute_slopes.csv").n.min() >= 6
    assert pd.read_parquet(output_dir / "residual_histogram").n_values.sum() == fit.n
    assert pd.read_parquet(output_dir / "sample_profile/variables").n.max() == min(
        5_000, len(areas)
    )


def test_qq_points(run, areas):
    df = areas.dropna(subset=[BURDEN, *TERMS])
    fit = Ols(df, TERMS)
    expected = (
        df[["row_id"]]
        .assign(fitted=fit.fitted, residual=fit.residuals)
        .sort_values(["residual", "row_id"])
        .assign(
            rank_no=range(1, fit.n + 1),
            sample_quantile=lambda points: points.residual / fit.residuals.std(),
            normal_quantile=lambda points: (points.rank_no / (fit.n + 1)).map(
                brute_force.NORMAL.inv_cdf
            ),
        )
    )
    assert_same_rows(run(exploration.residual_qq_points), expected, ["row_id"])

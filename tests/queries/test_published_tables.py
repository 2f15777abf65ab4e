"""Validate every published study table against pandas or an independently tested query."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from arealens.operators.regression.reports import FIT_METRICS
from arealens.queries import equity, exploration, missing, pressure, profiles, typology
from tests import brute_force
from tests.brute_force import BURDEN, COMMUTE, CORE_MEASURES, SHARES, TRANSIT, Ols
from tests.comparing import assert_same_rows, read_csv_folder

OVERALL = "metro_key.isna()"
PER_METRO = "metro_key.notna()"

# Maps study -> output table -> (equivalent query, optional filter on the query's rows).
EQUIVALENT_QUERIES = {
    exploration.tradeoff_study: {
        "quadrants": (exploration.tradeoff_study,),
        "row_counts": (profiles.study_row_counts, f"{PER_METRO} and n_rows > 0"),
        "summary": (
            profiles.describe_measures,
            f"{OVERALL} and column_name in {CORE_MEASURES}",
        ),
        "correlations": (
            exploration.correlation_matrix,
            f"{OVERALL} and column_a != 'ttw_total' and column_b != 'ttw_total'",
        ),
        "burden_boxes": (exploration.burden_box_stats,),
        "trend_lines": (exploration.metro_trend_lines,),
        "radar": (exploration.metro_radar_profile,),
    },
    exploration.exploratory_study: {
        "correlations": (exploration.correlation_matrix, OVERALL),
        "mean_abs_correlation": (exploration.mean_abs_correlation, OVERALL),
        "pair_plots": (exploration.pair_grid_counts,),
        "densities": (exploration.measure_densities,),
        "burden_summary": (exploration.burden_summary,),
        "burden_histogram": (exploration.burden_histogram,),
        "burden_boxes": (exploration.burden_box_stats,),
        "commute_slopes.csv": (
            exploration.metro_trend_lines,
            f"predictor == '{COMMUTE}'",
        ),
        "model_coefficients": (exploration.exploratory_study,),
        "residuals_and_qq_points": (exploration.residual_qq_points,),
    },
    profiles.profile_study: {
        "columns": (profiles.profile_study,),
        "missing_rates": (profiles.profile_study,),
        "commute_density": (exploration.commute_density,),
        "densities": (exploration.measure_densities, "column_name != 'residual'"),
    },
    missing.missing_data_study: {
        "filled": (missing.missing_data_study,),
        "indicators": (missing.missing_matrix,),
    },
    equity.equity_study: {
        "pooled_coefficients.csv": (
            equity.pooled_interaction_model,
            "model == 'linear'",
        ),
        "interaction_test": (equity.interaction_f_test, "model == 'linear'"),
        "baseline_coefficients": (equity.baseline_coefficients,),
        "anova.csv": (equity.group_anova,),
        "burden_t_tests": (equity.pairwise_student_tests,),
        "stratified_models": (equity.stratified_models,),
        "stratified_coefficients": (equity.stratified_raw_coefficients,),
        "group_pressure": (equity.group_pressure_profile,),
        "transit_boxes": (equity.transit_box_stats,),
        "long_commutes": (equity.long_commute_ranking,),
    },
    equity.disparity_study: {
        "welch_tests": (equity.disparity_study,),
        "row_counts": (profiles.study_row_counts, f"{PER_METRO} and n_rows > 0"),
        "shares": (equity.segment_shares,),
        "income_thresholds": (equity.income_thresholds,),
        "standardized_coefficients": (equity.stratum_coefficient_grid,),
        "baseline_coefficients": (equity.baseline_coefficients,),
        "pooled_coefficients": (
            equity.pooled_interaction_model,
            "model == 'quadratic'",
        ),
        "interaction_test": (equity.interaction_f_test, "model == 'quadratic'"),
    },
    pressure.pressure_index_study: {
        "combined/summary.csv": (pressure.pressure_index_study,),
        "combined/metrics": (pressure.burden_model_metrics,),
        "combined/correlations": (pressure.index_correlations, OVERALL),
        "rows/data": (pressure.pressure_index,),
        "rows/predictions": (pressure.pressure_index,),
        "by_metro/metrics": (pressure.burden_model_metrics,),
        "by_metro/burden_coefficients": (pressure.burden_model_robust,),
        "by_metro/validation": (pressure.burden_cross_validation,),
        "by_metro/variance_inflation": (pressure.variance_inflation,),
        "by_metro/correlations": (pressure.index_correlations, PER_METRO),
    },
    typology.typology_study: {
        "types": (typology.typology_study,),
        "race_boxes": (typology.cluster_race_boxes,),
        "race_lines": (typology.race_burden_lines,),
        "model_fit": (typology.cluster_model_ladder,),
        "aligned_coefficients": (typology.cluster_coefficient_comparison,),
        "burden_map": (typology.burden_map_layer,),
        "repeated_keys": (typology.boundary_key_audit, "problem == 'repeated'"),
    },
}


@pytest.fixture(scope="module")
def published(run, output_of):
    def read_output(study, name: str) -> pd.DataFrame:
        run(study)
        if name.endswith(".csv"):
            return read_csv_folder(output_of(study) / name).fillna({"metro_key": ""})
        return pd.read_parquet(output_of(study) / name, partitioning=None)

    return read_output


@pytest.mark.parametrize(
    ("study", "name"),
    [
        (study, name)
        for study in EQUIVALENT_QUERIES
        for name in EQUIVALENT_QUERIES[study]
    ],
)
def test_table_matches_equivalent_query(run, published, study, name):
    (query, *condition), actual = EQUIVALENT_QUERIES[study][name], published(
        study, name
    )
    expected = run(query).query(*condition) if condition else run(query)
    common_cols = list(actual.columns.intersection(expected.columns))
    assert len(common_cols) > 1
    assert_same_rows(
        actual[common_cols],
        expected[common_cols].drop_duplicates(),
        rtol=1e-7,
        atol=1e-9,
    )


def test_missing_value_counts(published, table):
    null_counts = table("areas").isna().sum()
    missing_report = published(exploration.tradeoff_study, "missing").set_index(
        "column_name"
    )
    assert missing_report.n_missing.to_dict() == null_counts[null_counts > 0].to_dict()
    diagnostics = published(exploration.exploratory_study, "diagnostics.csv")
    assert (
        diagnostics.set_index("column_name")
        .n_null[CORE_MEASURES]
        .equals(null_counts[CORE_MEASURES])
    )

    is_missing = table("household_survey").isna() | (table("household_survey") == "?")
    before, after = (
        published(missing.missing_data_study, f"missing_{stage}")
        .set_index("column_name")
        .n_missing
        for stage in ("before", "after")
    )
    assert before.to_dict() == is_missing.sum().to_dict()
    assert after.to_dict() == (is_missing.sum() * is_missing.all()).to_dict()


@pytest.mark.parametrize(
    ("study", "name", "column"),
    [
        (exploration.exploratory_study, "pair_plots", BURDEN),
        (profiles.profile_study, "pair_plots", "pct_rent_burden_30"),
        (profiles.profile_study, "burden_by_race", SHARES[0]),
    ],
)
def test_scatter_grids_count_all_non_null_pairs(published, areas, study, name, column):
    totals = published(study, name).groupby(["column_x", "column_y"]).n_rows.sum()
    assert column in totals
    assert totals.to_dict() == {
        pair: len(areas[list(pair)].dropna()) for pair in totals.index
    }


def test_profile_histograms_and_correlations(published, areas):
    bins = published(profiles.profile_study, "histograms").groupby("column_name")
    stats = bins.agg(
        count=("n_values", "sum"), min=("bin_low", "min"), max=("bin_high", "max")
    )
    np.testing.assert_allclose(stats, areas[stats.index].agg(list(stats.columns)).T)
    matrix = published(profiles.profile_study, "correlations")
    matrix = matrix.pivot(index="column_a", columns="column_b", values="r")
    np.testing.assert_allclose(matrix, areas[matrix.columns].corr(), atol=1e-10)


def test_exploratory_model_diagnostics(published, areas):
    terms = [COMMUTE, TRANSIT, "zori"]
    fit = Ols(areas.dropna(subset=[BURDEN, *terms]), terms)
    residual_tests = published(exploration.exploratory_study, "residual_tests")
    assert_same_rows(residual_tests, [brute_force.residual_tests(fit)])
    (metrics,) = published(exploration.exploratory_study, "model_fit").to_dict(
        "records"
    )
    for name in FIT_METRICS.keys() & vars(fit).keys():
        assert metrics[name] == pytest.approx(vars(fit)[name])


def test_equity_findings_and_summary(run, published):
    findings = published(equity.equity_study, "findings.csv").query(
        "metric == 'rmse_mean'"
    )
    mean_rmse = run(equity.equity_cv_stability).groupby("metro_key").rmse.mean()
    assert findings.set_index("metro_key").estimate.to_dict() == pytest.approx(
        mean_rmse.to_dict()
    )
    summary = published(equity.equity_study, "group_summary.csv")
    assert_same_rows(summary, run(equity.group_summary), rtol=0, atol=0.000501)
    strata = published(equity.disparity_study, "stratified_models")
    assert_same_rows(strata[strata.n >= 10], run(equity.stratified_models))


def test_index_descriptives_and_transit_coefficients(run, published, areas):
    index_by_metro = brute_force.pressure_index(areas).groupby("metro_key")
    for row in published(
        pressure.pressure_index_study, "by_metro/descriptives"
    ).itertuples():
        stats = (
            row.n,
            row.mean,
            row.std,
            row.min_value,
            row.q25,
            row.q50,
            row.q75,
            row.max_value,
        )
        expected = index_by_metro.get_group(row.metro_key)[row.column_name].describe()
        np.testing.assert_allclose(stats, expected, atol=1e-9)
    slopes = published(pressure.pressure_index_study, "by_metro/transit_coefficients")
    slopes = slopes[slopes.term == TRANSIT][["metro_key", "coef", "std_err", "p_value"]]
    fits = run(pressure.index_transit_regression)
    fits = fits[["metro_key", "slope", "slope_std_err", "slope_pvalue"]]
    assert_same_rows(slopes, fits.set_axis(slopes.columns, axis=1))


def test_index_quantile_slopes(run, published):
    # The loss may have no unique minimizer, so two runs can converge to slightly different fits.
    slopes = published(pressure.pressure_index_study, "by_metro/transit_quantiles")
    assert_same_rows(
        slopes, run(pressure.index_quantile_significance), ["metro_key", "tau"], 1e-2
    )

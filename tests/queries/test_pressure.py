"""Validate the rent burden model, pressure index and revision scoring against brute-force results."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from arealens.queries import pressure, revisions
from tests import brute_force
from tests.brute_force import (
    BURDEN,
    BURDEN_TERMS,
    COMMUTE,
    NORMAL,
    TRANSIT,
    Ols,
    complete_groups,
    normal_two_sided,
    safe_ratio,
)
from tests.comparing import assert_same_rows, read_csv_folder

PREDICTORS = [COMMUTE, "renter_share", "pct_car", "pop_density"]


@pytest.fixture(scope="module")
def models(areas) -> dict[str, Ols]:
    groups = complete_groups(areas, [BURDEN, *BURDEN_TERMS])
    return {metro: Ols(rows, BURDEN_TERMS) for metro, rows in groups}


@pytest.fixture(scope="module")
def indexed(areas) -> pd.DataFrame:
    return brute_force.pressure_index(areas)


@pytest.fixture(scope="module")
def with_transit(indexed) -> dict[str, pd.DataFrame]:
    groups = complete_groups(indexed, [TRANSIT], min_n=2)
    return {metro: rows for metro, rows in groups if rows[TRANSIT].nunique() > 1}


@pytest.fixture(scope="module")
def feed(table) -> pd.DataFrame:
    rows = table("area_revisions").drop_duplicates("revision_id")
    return rows.assign(commute_sq=rows[COMMUTE] ** 2)


def assign_tiers(scores: pd.Series, low, high) -> np.ndarray:
    return np.select(
        [scores <= low, scores <= high, scores > high], ["Low", "Medium", "High"], None
    )


def test_pressure_index(run, indexed):
    columns = [
        "row_id",
        "metro_key",
        "rent_to_income_pred",
        "rent_pred_z",
        "commute_z",
        "aci",
    ]
    expected = indexed[[*columns, "pressure_cat"]]
    assert_same_rows(run(pressure.pressure_index), expected, ["row_id"], atol=1e-10)


def test_top_pressure_areas(run, indexed):
    top = (
        indexed.sort_values(["aci", "row_id"], ascending=[False, True])
        .groupby("metro_key")
        .head(10)
    )
    top = top.assign(rank_no=top.groupby("metro_key").cumcount() + 1)
    columns = [
        "metro_key",
        "rank_no",
        "row_id",
        "district_id",
        "zcta5ce",
        "aci",
        COMMUTE,
        TRANSIT,
    ]
    assert_same_rows(
        run(pressure.top_pressure_areas), top[columns], columns[:2], atol=1e-10
    )


def test_approx_pressure_tiers(run, indexed):
    result = run(pressure.approx_pressure_tiers)
    columns = ["row_id", "metro_key", "aci"]
    assert list(result.columns) == [*columns, "cut_low", "cut_high", "pressure_cat"]
    assert_same_rows(result[columns], indexed[columns], atol=1e-10)
    assert (
        result.pressure_cat == assign_tiers(result.aci, result.cut_low, result.cut_high)
    ).all()
    for _, rows in result.groupby("metro_key"):
        for quantile, (cutoff,) in [
            (1 / 3, set(rows.cut_low)),
            (2 / 3, set(rows.cut_high)),
        ]:
            assert (rows.aci < cutoff).sum() <= (quantile + 0.005) * len(rows) + 1
            assert (rows.aci <= cutoff).sum() >= (quantile - 0.005) * len(rows) - 1


def test_pressure_index_study(run, output_of, indexed, models, areas, table):
    mean_cols = {
        "mean_aci": "aci",
        "mean_pred_rent": "rent_to_income_pred",
        "mean_commute": COMMUTE,
        "mean_transit": TRANSIT,
        "mean_renter_share": "renter_share",
        "mean_vehicle": "pct_car",
        "mean_density": "pop_density",
    }
    expected = [
        {"metro_key": metro, "pressure_cat": tier}
        | {name: rows[col].mean() for name, col in mean_cols.items()}
        | {"n_zctas": len(rows[["district_id", "zcta5ce"]].dropna().drop_duplicates())}
        for (metro, tier), rows in indexed.groupby(["metro_key", "pressure_cat"])
    ]
    assert_same_rows(run(pressure.pressure_index_study), expected, atol=1e-10)

    output_dir = output_of(pressure.pressure_index_study)
    assert len(read_csv_folder(output_dir / "combined/summary.csv")) == len(expected)
    skipped = read_csv_folder(output_dir / "combined/skipped_metros.csv")
    assert set(skipped.metro_key) == {
        *areas.metro_key,
        *table("metros").metro_key,
    } - set(models)
    for name in ("data", "predictions"):
        assert len(list((output_dir / "rows" / name).glob("metro_key=*"))) == len(
            models
        )
        assert len(
            pd.read_parquet(output_dir / "rows" / name, partitioning=None)
        ) == len(indexed)
    for name in (
        "metrics",
        "burden_coefficients",
        "descriptives",
        "correlations",
        "validation",
    ):
        assert set(pd.read_parquet(output_dir / "by_metro" / name).metro_key) == set(
            models
        )
    pooled = pd.read_parquet(output_dir / "combined/descriptives").set_index(
        "column_name"
    )
    assert pooled.q50["aci"] == pytest.approx(indexed.aci.median())


def test_index_correlations(run, indexed):
    result = run(pressure.index_correlations)
    pooled = result[result.metro_key.isna()].pivot(
        index="column_a", columns="column_b", values="r"
    )
    np.testing.assert_allclose(pooled, indexed[pooled.columns].corr(), atol=1e-10)
    assert len(result) == pooled.size * (indexed.metro_key.nunique() + 1)


def test_burden_model_robust(run, models):
    expected = [
        {"metro_key": metro, "term": term, "n": fit.n, "coef": coef, "std_err": std_err}
        | {"p_value": normal_two_sided(safe_ratio(coef, std_err))}
        for metro, fit in models.items()
        for term, coef, std_err in zip(fit.terms, fit.coef, fit.hc3())
    ]
    assert_same_rows(run(pressure.burden_model_robust), expected)


def test_variance_inflation(run, indexed):
    expected = []
    for metro, rows in indexed.groupby("metro_key"):
        for feature in PREDICTORS:
            regressors = [name for name in PREDICTORS if name != feature]
            values = rows[feature]
            residuals = (
                values
                - rows[regressors]
                @ np.linalg.lstsq(rows[regressors], values, rcond=1e-12)[0]
            )
            centered_fit = Ols(rows, regressors, feature)
            expected.append(
                {
                    "metro_key": metro,
                    "feature": feature,
                    "vif": safe_ratio(
                        values @ values, round(residuals @ residuals, 15)
                    ),
                    "vif_centered": safe_ratio(centered_fit.tss, centered_fit.rss),
                }
            )
    assert_same_rows(run(pressure.variance_inflation), expected)


def test_burden_cross_validation(run, output_of, areas):
    result = run(pressure.burden_cross_validation)
    folds, parts = result.set_index("row_id").fold, []
    for _, rows in complete_groups(areas, [BURDEN, *BURDEN_TERMS]):
        rows = rows.assign(fold=rows.row_id.map(folds))
        assert not rows.fold.is_monotonic_increasing
        for fold in range(1, 6):
            held_out = rows[rows.fold == fold]
            assert len(held_out) == len(rows) // 5 + (fold <= len(rows) % 5)
            predicted = Ols(rows[rows.fold != fold], BURDEN_TERMS).predict(held_out)
            metrics = brute_force.prediction_errors(held_out[BURDEN], predicted)
            part = held_out[["row_id", "metro_key", "fold"]]
            parts.append(
                part.assign(prediction=predicted, n_test=len(held_out), **metrics)
            )
    assert_same_rows(result, pd.concat(parts))

    summary = pd.read_parquet(output_of(pressure.burden_cross_validation) / "summary")
    per_fold = result.drop_duplicates(["metro_key", "fold"]).groupby(
        "metro_key", as_index=False
    )
    assert_same_rows(
        summary[["metro_key", "mae_mean"]], per_fold.agg(mae_mean=("mae", "mean"))
    )


def test_burden_model_metrics(run, models, with_transit):
    folds = run(pressure.burden_cross_validation).drop_duplicates(["metro_key", "fold"])
    cv_means = folds.groupby("metro_key")[["rmse", "mae", "r2"]].mean()
    cv_means = cv_means.rename(columns="cv_{}_mean".format)
    fits = [
        (metro, "RentBurdenModel", fit, cv_means.loc[metro])
        for metro, fit in models.items()
    ]
    fits += [
        (metro, "ACI_OLS", Ols(rows, [TRANSIT], "aci"), {})
        for metro, rows in with_transit.items()
    ]
    expected = [
        {"metro_key": metro, "model": name, "n": fit.n, "design_rank": fit.rank}
        | {"r2": fit.r2, "adj_r2": fit.adj_r2, "aic": fit.aic}
        | {"bic": -2 * fit.log_likelihood + math.log(fit.n) * fit.rank, **cv_metrics}
        for metro, name, fit, cv_metrics in fits
    ]
    assert_same_rows(run(pressure.burden_model_metrics), expected)


def test_observed_pressure_index(run, areas):
    rows = areas.dropna(subset=[BURDEN, COMMUTE])
    by_metro = rows.groupby("metro_key")
    scores = (by_metro[col].transform(brute_force.zscores) for col in (BURDEN, COMMUTE))
    result = run(pressure.observed_pressure_index)
    expected = rows[["row_id", "metro_key"]].assign(observed_index=sum(scores))
    assert_same_rows(result.drop(columns="pressure_cat"), expected, atol=1e-10)
    ranked = result.sort_values(["observed_index", "row_id"])
    for _, tiers in ranked.groupby("metro_key").pressure_cat:
        terciles = np.searchsorted(
            np.r_[1, 2] * (len(tiers) - 1), 3 * np.arange(len(tiers))
        )
        assert list(tiers) == list(np.array(["Low", "Medium", "High"])[terciles])


def test_index_transit_regression(run, with_transit):
    expected = []
    for metro, rows in with_transit.items():
        fit = Ols(rows, [TRANSIT], "aci")
        std_errs = fit.hc3()
        expected.append(
            {
                "metro_key": metro,
                "n": fit.n,
                "intercept": fit.coef[0],
                "slope": fit.coef[1],
            }
            | {
                "r2": fit.r2,
                "intercept_std_err": std_errs[0],
                "slope_std_err": std_errs[1],
            }
            | {"slope_pvalue": normal_two_sided(safe_ratio(fit.coef[1], std_errs[1]))}
        )
    assert_same_rows(run(pressure.index_transit_regression), expected)


def test_quantile_regression_minimizes_pinball_loss(run, with_transit):
    fits = run(pressure.index_quantile_regression)
    assert list(fits.columns) == ["metro_key", "tau", "n", "intercept", "slope", "loss"]
    expected_keys = [
        (metro, tau) for metro in with_transit for tau in (0.25, 0.5, 0.75)
    ]
    assert sorted(zip(fits.metro_key, fits.tau)) == expected_keys
    for fit in fits.itertuples():
        x, y = with_transit[fit.metro_key][[TRANSIT, "aci"]].to_numpy().T
        assert fit.n == len(x)
        expected_loss = brute_force.pinball_loss(
            y - fit.intercept - fit.slope * x, fit.tau
        )
        assert fit.loss == pytest.approx(expected_loss, rel=1e-9, abs=1e-10)
        assert fit.loss <= brute_force.min_pinball_loss(x, y, fit.tau) * 1.0001 + 1e-10


def test_quantile_std_errors_match_kernel_sandwich_estimator(run, with_transit):
    fits = run(pressure.index_quantile_regression).set_index(["metro_key", "tau"])
    result = run(pressure.index_quantile_significance)
    assert len(result) == len(fits)
    for row in result[result.n >= 25].itertuples():
        rows = with_transit[row.metro_key]
        fit = fits.loc[row.metro_key, row.tau]
        residuals = (rows.aci - fit.intercept - fit.slope * rows[TRANSIT]).to_numpy()
        z = NORMAL.inv_cdf(row.tau)
        tau_bandwidth = math.cbrt(
            NORMAL.inv_cdf(0.975) ** 2
            * 1.5
            * NORMAL.pdf(z) ** 2
            / (2 * z * z + 1)
            / row.n
        )
        scale = min(
            rows.aci.std(ddof=0), np.ptp(np.quantile(residuals, [0.25, 0.75])) / 1.34
        )
        bandwidth = scale * (
            NORMAL.inv_cdf(row.tau + tau_bandwidth)
            - NORMAL.inv_cdf(row.tau - tau_bandwidth)
        )
        density = (0.75 * (1 - (residuals / bandwidth) ** 2).clip(0)).mean() / bandwidth
        weights = np.where(residuals > 1e-6, row.tau, 1 - row.tau)
        std_err = (
            np.linalg.norm(Ols(rows, [TRANSIT], "aci").inverse[1] * weights) / density
        )
        assert row.std_err == pytest.approx(std_err, rel=1e-3)
        assert row.p_value == pytest.approx(
            brute_force.t_two_sided(row.slope / row.std_err, row.n - 2)
        )


def test_revision_prediction_errors(run, feed, models):
    dated = feed[feed.metro_key.isin(models)].dropna(subset="period")
    dated = dated.assign(
        month_start=dated.period.map(lambda ts: ts.date().replace(day=1))
    )
    expected = []
    for (metro, month), rows in complete_groups(
        dated, [BURDEN, *PREDICTORS], ["metro_key", "month_start"], 1
    ):
        predicted = models[metro].predict(rows)
        expected.append(
            {"metro_key": metro, "month_start": month, "n": len(rows)}
            | {"mean_error": (rows[BURDEN] - predicted).mean()}
            | brute_force.prediction_errors(rows[BURDEN], predicted)
        )
    assert_same_rows(run(revisions.revision_prediction_errors), expected)


def test_stream_pressure_scores(run, feed, models, indexed):
    parts = []
    for metro, rows in feed.groupby("metro_key"):
        part = rows[["revision_id", "metro_key"]]
        if metro in models:
            snapshot = indexed[indexed.metro_key == metro]
            values = {
                "rent_to_income_pred": models[metro].predict(rows),
                COMMUTE: rows[COMMUTE],
            }
            stddevs = {
                name: round(snapshot[name].std(ddof=0), 13) or math.inf
                for name in values
            }
            aci = sum(
                (values[name] - snapshot[name].mean()) / stddevs[name]
                for name in values
            )
            cutoffs = snapshot.aci.quantile([1 / 3, 2 / 3]) + 1e-10
            scores = {"aci": aci, "pressure_cat": assign_tiers(aci, *cutoffs)}
            part = part.assign(
                rent_to_income_pred=values["rent_to_income_pred"], **scores
            )
        parts.append(part)
    assert_same_rows(
        run(revisions.stream_pressure_scores),
        pd.concat(parts),
        ["revision_id"],
        atol=1e-9,
    )

"""Tests comparing absorbed fixed effects with OLS on explicit dummy variables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from arealens.operators import regression
from arealens.operators.regression import Absorbed, levels
from arealens.plans.columns import MEASURES
from arealens.queries import equity, revisions
from arealens.runtime import tasks
from tests import brute_force
from tests.brute_force import BURDEN, COMMUTE, TRANSIT, Ols
from tests.comparing import assert_same_rows, read_csv_folder, to_pandas

TERMS = ["a", "b", "c"]
UNITS = Absorbed(["region", "unit"], "unit")


def make_panel_data(seed: int, level_sizes: list[int], **overrides) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    level = np.repeat(range(len(level_sizes)), level_sizes)
    pdf = pd.DataFrame(
        rng.normal([0, 50, 4e3], [1, 30, 900], (len(level), 3)), columns=TERMS
    )
    pdf = pdf.assign(level=level, region=level % 3 * 9 - 8, unit=level.astype(str))
    pdf = pdf.assign(y=pdf.a - pdf.b / 40 + np.sin(level) + rng.normal(size=len(level)))
    return pdf.assign(**overrides)


@pytest.fixture(scope="module")
def cases() -> pd.DataFrame:
    unbalanced_sizes = [1, 2, 2, 3, 5, 8, 1, 40, 1, 2, 13, 700]
    designs = {
        "plain": make_panel_data(0, unbalanced_sizes),
        "fixed within levels": make_panel_data(
            1, unbalanced_sizes, c=lambda pdf: 100.1 * np.cos(pdf.level)
        ),
        "constant and zero": make_panel_data(2, unbalanced_sizes, b=0.3, c=0.0),
        "collinear": make_panel_data(
            3, unbalanced_sizes, c=lambda pdf: 2 * pdf.a - pdf.b + pdf.level
        ),
        "single rows": make_panel_data(4, [1] * 9),
        "one pair": make_panel_data(5, [1, 1, 2, 1, 1, 1, 1, 1]),
        "one level": make_panel_data(6, [25]),
        "one row": make_panel_data(7, [1]),
        "balanced": make_panel_data(8, [6] * 10),
    }
    pdf = (
        pd.concat(designs, names=["case"])
        .reset_index("case")
        .sample(frac=1, random_state=0)
    )
    return pdf.assign(id=range(len(pdf)))


@pytest.fixture(scope="module")
def fitted(frame, cases):
    incomplete_pdf = cases[:40].assign(id=lambda pdf: -1 - pdf.id, b=np.nan)
    null_unit_pdf = cases[:40].assign(id=lambda pdf: -100 - pdf.id, unit=None)
    df = frame(**pd.concat([cases, incomplete_pdf, null_unit_pdf])).repartition(3)
    return df, regression.fixed_effects(df, "y", TERMS, UNITS, ["case"])


def fit_dummy_ols(pdf: pd.DataFrame, terms: list[str], y: str, factor: Absorbed) -> Ols:
    keys = list(pdf[list(factor.columns)].itertuples(index=False, name=None))
    dummies = {
        f"{factor.label}={':'.join(map(str, level))}": [
            float(key == level) for key in keys
        ]
        for level in sorted(set(keys))[1:]
    }
    return Ols(
        pd.concat([pdf, pd.DataFrame(dummies, pdf.index)], axis=1),
        [*terms, *dummies],
        y,
    )


def test_coefficients_match_dummy_ols(fitted, cases):
    expected = [
        {"case": case} | coef_row
        for case, pdf in cases.groupby("case")
        for coef_row in fit_dummy_ols(pdf, TERMS, "y", UNITS).coef_rows()
    ]
    assert_same_rows(
        to_pandas(regression.coef_table(fitted[1])), expected, rtol=1e-7, atol=1e-11
    )


def test_fit_metrics_and_diagnostics_match_dummy_ols(fitted, cases):
    reference_fits = {
        case: fit_dummy_ols(pdf, TERMS, "y", UNITS)
        for case, pdf in cases.groupby("case")
    }
    metrics = to_pandas(regression.fit_metrics(fitted[1]))[
        ["case", "n", "design_rank", "r2"]
    ]
    expected = [(case, fit.n, fit.rank, fit.r2) for case, fit in reference_fits.items()]
    assert_same_rows(metrics, pd.DataFrame(expected, columns=metrics.columns))
    expected = [
        {"case": case} | (brute_force.residual_tests(fit) if fit.n > 1 else {"n": 1})
        for case, fit in reference_fits.items()
    ]
    assert_same_rows(
        to_pandas(regression.residual_tests(*fitted, "id")), expected, rtol=1e-7
    )


def test_level_spanning_multiple_batches_is_merged_once(monkeypatch):
    monkeypatch.setattr(tasks, "CHUNK_BYTES", 0)
    pdf = make_panel_data(0, [1, 30, 2, 9, 1])
    table = pa.table({"level": pdf.level, "_n": [1] * len(pdf), "a": pdf.a, "b": pdf.b})
    merged = pa.Table.from_batches(
        levels._merge_level_batches(0, iter(table.to_batches(4)))
    ).to_pandas()
    means = merged[merged._n > 0].set_index("level")
    within_factor = merged[merged._n == 0][["a", "b"]]
    groups = pdf.groupby("level")[["a", "b"]]
    deviations = pdf[["a", "b"]] - groups.transform("mean")
    np.testing.assert_allclose(means, np.column_stack([groups.size(), groups.mean()]))
    np.testing.assert_allclose(
        within_factor.T @ within_factor, deviations.T @ deviations
    )


def test_model_is_empty_without_complete_rows(frame):
    model = regression.fixed_effects(
        frame(**make_panel_data(0, [3], a=np.nan)), "y", TERMS, UNITS
    )
    assert regression.coef_table(model).collect() == []


def test_pooled_queries_scale_to_five_thousand_metros(spark, tmp_path):
    rng = np.random.default_rng(9)
    controls = ["pct_car", TRANSIT, "total_pop"]
    measures = [BURDEN, COMMUTE, "median_income", *controls]
    pdf = pd.DataFrame(rng.random((30_000, 6)), columns=measures)
    pdf = pdf.assign(row_id=pdf.index, metro_key=[f"m{i % 5_000}" for i in pdf.index])
    pd.DataFrame(0.0, pdf.index, MEASURES).assign(**pdf).to_parquet(
        tmp_path / "areas.parquet"
    )
    is_low_income = pdf.median_income <= pdf.groupby(
        "metro_key"
    ).median_income.transform("quantile", 0.4)
    pdf = pdf.assign(
        low_income=1.0 * is_low_income, commute_x_lowincome=is_low_income * pdf[COMMUTE]
    )
    terms = [COMMUTE, "low_income", "commute_x_lowincome", *controls]
    groups = pdf.groupby("metro_key")[[*terms, BURDEN]]
    within_fit = Ols(pdf[[*terms, BURDEN]] - groups.transform("mean"), terms)
    effects = groups.mean() @ np.r_[-within_fit.coef[1:], 1]

    actual = to_pandas(equity.pooled_interaction_model(spark, str(tmp_path)))
    actual = actual[actual.model == "linear"].set_index("term").coef
    assert len(actual) == len(terms) + 5_000
    np.testing.assert_allclose(actual[terms], within_fit.coef[1:])
    np.testing.assert_allclose(
        actual["metro=" + effects.index[1:]], effects[1:] - effects["m0"]
    )
    f_test, _ = (
        equity.interaction_f_test(spark, str(tmp_path)).orderBy("model").collect()
    )
    assert (f_test.df_full, f_test.rss_full) == (
        25_000 - len(terms),
        pytest.approx(within_fit.rss),
    )
    diagnostics, _ = (
        equity.pooled_residual_tests(spark, str(tmp_path)).orderBy("model").collect()
    )
    expected = brute_force.residual_tests(within_fit)
    assert diagnostics.durbin_watson == pytest.approx(expected["durbin_watson"])


def test_area_panel_study(run, output_of, table):
    sources = [
        table("areas").assign(revised=False).rename(columns={"row_id": "id"}),
        table("area_revisions")
        .assign(revised=True)
        .rename(columns={"revision_id": "id"}),
    ]
    pdf = pd.concat(sources, ignore_index=True)
    pdf = pdf.assign(code=pdf.zcta5ce.str.extract("([0-9]{5})"))
    pdf = pdf.dropna(subset=["code", "period"])
    months = 12 * pdf.period.dt.year + pdf.period.dt.month
    panel = (
        pdf.assign(month_no=months - months.min(), commute_sq=pdf[COMMUTE] ** 2)
        .sort_values(["period", "revised", "received_at", "id"])
        .drop_duplicates(["district_id", "code", "month_no"], keep="last")
    )
    terms = [
        COMMUTE,
        "commute_sq",
        "renter_share",
        "pct_car",
        "pop_density",
        "month_no",
    ]
    complete_cases = panel.dropna(subset=[BURDEN, *terms])
    fit = fit_dummy_ols(
        complete_cases, terms, BURDEN, Absorbed(["district_id", "code"], "area")
    )
    expected = pd.DataFrame(fit.coef_rows())[["term", "coef", "std_err", "p_value"]]
    expected = expected.assign(n=fit.n, n_areas=len(fit.terms) - len(terms))

    assert_same_rows(run(revisions.area_panel_study), expected, rtol=1e-7)
    output_dir = output_of(revisions.area_panel_study)
    assert_same_rows(
        read_csv_folder(output_dir / "coefficients.csv"), expected, rtol=1e-7
    )
    written_panel = pd.read_parquet(output_dir / "panel")
    panel = panel.assign(
        month_start=panel.period.dt.to_period("M").dt.start_time.dt.date
    )
    assert_same_rows(
        written_panel,
        panel[written_panel.columns],
        ["district_id", "code", "month_start"],
    )

"""Check hypothesis tests and regressions by income and race against brute-force references."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from arealens.queries import equity
from tests import brute_force
from tests.brute_force import (
    BASELINE_TERMS,
    BURDEN,
    COMMUTE,
    CONTROLS,
    TRANSIT,
    Ols,
    complete_groups,
    safe_ratio,
    squares,
    significance_stars,
)
from tests.comparing import assert_same_rows, read_csv_folder

CATEGORY = "demographic_category"
GROUP = ["metro_key", "split_by", "group_label"]
LINEAR = [COMMUTE, *CONTROLS]
QUINTILES = np.array(["Q1_Lowest", "Q2_Low", "Q3_Middle", "Q4_High", "Q5_Highest"])


def quintile_places(incomes: pd.Series) -> np.ndarray:
    edges = np.sort(incomes)[(len(incomes) - 1) * np.arange(1, 5) // 5]
    return np.searchsorted(edges, incomes)


@pytest.fixture(scope="module")
def earners(areas) -> pd.DataFrame:
    df = areas[areas.median_income > 0]
    quintile_idx = (
        df.groupby("metro_key").median_income.transform(quintile_places).astype(int)
    )
    groups = ["White", "Black", "Hispanic"]
    majority_masks = [df[f"pct_{group.lower()}"] > 50 for group in groups]
    return df.assign(
        demographic_category=np.select(
            majority_masks, [f"Majority {g}" for g in groups], "Diverse"
        ),
        income_quintile=QUINTILES[quintile_idx],
        low_income=1 * (quintile_idx < 2),
        commute_x_lowincome=df[COMMUTE] * (quintile_idx < 2),
        pct_long_commute=df.pct_commute_45_59 + df.pct_commute_60_plus,
    )


def stack_groupings(df: pd.DataFrame) -> pd.DataFrame:
    group_cols = (CATEGORY, "income_quintile")
    return pd.concat(
        df.assign(split_by=name, group_label=df[name]) for name in group_cols
    )


@pytest.fixture(scope="module")
def anova(earners) -> pd.DataFrame:
    results = []
    for (metro, split_by), df in stack_groupings(earners).groupby(GROUP[:2]):
        for outcome in (BURDEN, COMMUTE, TRANSIT, "pct_long_commute"):
            groups = [
                group[outcome]
                for _, group in complete_groups(df, [outcome], "group_label", 1)
            ]
            n, k = sum(map(len, groups)), len(groups)
            ss_between = sum(
                len(group) * (group.mean() - df[outcome].mean()) ** 2
                for group in groups
            )
            f_stat = safe_ratio(
                ss_between * (n - k), sum(map(squares, groups)) * (k - 1)
            )
            p_value = brute_force.f_tail(f_stat, k - 1, n - k)
            results.append(
                (
                    metro,
                    split_by,
                    outcome,
                    n,
                    k,
                    f_stat,
                    p_value,
                    significance_stars(p_value),
                )
            )
    columns = [*GROUP[:2], "outcome", "n", "n_groups", "f_stat", "p_value", "sig"]
    return pd.DataFrame(results, columns=columns)


@pytest.fixture(scope="module")
def baselines(earners) -> dict[str, Ols]:
    return {
        metro: Ols(df, BASELINE_TERMS)
        for metro, df in complete_groups(earners, [BURDEN, *BASELINE_TERMS])
    }


@pytest.fixture(scope="module")
def pooled(earners) -> dict[str, tuple[Ols, Ols]]:
    """Fit each pooled model with and without the interaction term."""
    df = earners.dropna(subset=[BURDEN, *LINEAR])
    dummies = pd.get_dummies(
        df.metro_key, prefix="metro", prefix_sep="=", drop_first=True
    )
    df, base_terms = pd.concat([df, dummies], axis=1), [
        *LINEAR,
        "low_income",
        *dummies.columns,
    ]
    return {
        name: (Ols(df, [*terms, "commute_x_lowincome"]), Ols(df, terms))
        for name, terms in {
            "linear": base_terms,
            "quadratic": [*base_terms, "commute_sq"],
        }.items()
    }


def test_anova(run, anova):
    assert_same_rows(run(equity.group_anova), anova)


def test_pairwise_student_t_tests(run, earners):
    expected = []
    for metro, df in earners.groupby("metro_key"):
        groups = [
            (label, values.dropna()) for label, values in df.groupby(CATEGORY)[BURDEN]
        ]
        for (label_a, a), (label_b, b) in combinations(groups, 2):
            dof = len(a) + len(b) - 2
            variance = safe_ratio(squares(a) + squares(b), dof) * (
                safe_ratio(1, len(a)) + safe_ratio(1, len(b))
            )
            t_stat = safe_ratio(a.mean() - b.mean(), math.sqrt(variance))
            p_value = brute_force.t_two_sided(t_stat, dof)
            expected.append(
                {
                    "metro_key": metro,
                    "group_1": label_a,
                    "group_2": label_b,
                    "n1": len(a),
                    "n2": len(b),
                }
                | {
                    "mean_diff": a.mean() - b.mean(),
                    "t_stat": t_stat,
                    "p_value": p_value,
                }
                | {"sig": significance_stars(p_value)}
            )
    assert_same_rows(run(equity.pairwise_student_tests), expected)


def welch_test(a: pd.Series, b: pd.Series, n_comparisons: int) -> dict:
    if min(len(a), len(b)) < 2:
        return dict.fromkeys(["mean_diff", "t_stat", "p_value", "adj_p"]) | {
            "sig": "too few obs"
        }
    se2_a, se2_b = (
        squares(values) / (len(values) - 1) / len(values) for values in (a, b)
    )
    t_stat = safe_ratio(a.mean() - b.mean(), math.sqrt(se2_a + se2_b))
    dof = safe_ratio(
        (se2_a + se2_b) ** 2, se2_a**2 / (len(a) - 1) + se2_b**2 / (len(b) - 1)
    )
    p_value = brute_force.t_two_sided(t_stat, dof)
    adj_p = np.minimum(p_value * n_comparisons, 1)
    stats = {"mean_diff": a.mean() - b.mean(), "t_stat": t_stat, "p_value": p_value}
    return stats | {"adj_p": adj_p, "sig": significance_stars(adj_p)}


def test_disparity_study(run, output_of, earners, pooled):
    expected = []
    for metro, df in earners.groupby("metro_key"):
        for outcome in (BURDEN, COMMUTE, "pct_car"):
            pairs = list(combinations(complete_groups(df, [outcome], CATEGORY, 1), 2))
            expected += [
                {
                    "metro_key": metro,
                    "outcome": outcome,
                    "group_1": label_a,
                    "group_2": label_b,
                }
                | {"n1": len(a), "n2": len(b)}
                | welch_test(a[outcome], b[outcome], len(pairs))
                for (label_a, a), (label_b, b) in pairs
            ]
    assert_same_rows(run(equity.disparity_study), expected)

    output_dir = output_of(equity.disparity_study)
    (f_test,) = pd.read_parquet(output_dir / "interaction_test").itertuples()
    assert (f_test.model, f_test.rss_full) == (
        "quadratic",
        pytest.approx(pooled["quadratic"][0].rss),
    )
    strata = complete_groups(
        stack_groupings(earners), [BURDEN, *LINEAR], GROUP, min_n=5
    )
    assert len(pd.read_parquet(output_dir / "stratified_models")) == len(strata)


def test_baseline_coefficients(run, baselines):
    expected = [
        {"metro_key": key} | row
        for key, fit in baselines.items()
        for row in fit.coef_rows()
    ]
    assert_same_rows(run(equity.baseline_coefficients), expected)


def test_significance_grid(run, baselines):
    expected = [
        {"metro_key": metro}
        | {term: significance_stars(fit.p_value(term)) for term in BASELINE_TERMS}
        for metro, fit in baselines.items()
    ]
    assert_same_rows(run(equity.baseline_significance_grid), expected)


def test_plurality_shares(run):
    labels = run(equity.demographic_labels).groupby("metro_key").plurality_label
    counts = {
        "n_areas": labels.value_counts(),
        "pct": 100 * labels.value_counts(normalize=True),
    }
    shares = run(equity.plurality_shares)
    caption_pcts = shares.pop("caption").str.removesuffix("%").astype(float)
    assert_same_rows(shares, pd.DataFrame(counts).reset_index())
    np.testing.assert_allclose(caption_pcts, shares.pct, atol=0.05)


def test_baseline_fit_metrics(run, baselines):
    expected = [
        {
            "metro_key": metro,
            "n": fit.n,
            "design_rank": fit.rank,
            "rss": fit.rss,
            "r2": fit.r2,
            "adj_r2": fit.adj_r2,
            "f_stat": fit.f_stat,
            "f_pvalue": fit.f_pvalue(),
            "log_likelihood": fit.log_likelihood,
            "aic": fit.aic,
            "bic": -2 * fit.log_likelihood + math.log(fit.n) * fit.rank,
        }
        for metro, fit in baselines.items()
    ]
    assert_same_rows(run(equity.baseline_fit_metrics), expected)


def test_residual_diagnostics(run, baselines):
    expected = [
        {"metro_key": key} | brute_force.residual_tests(fit)
        for key, fit in baselines.items()
    ]
    assert_same_rows(run(equity.residual_tests), expected)


def test_pooled_residual_diagnostics(run, pooled):
    expected = [
        {"model": name} | brute_force.residual_tests(fit)
        for name, (fit, _) in pooled.items()
    ]
    assert_same_rows(run(equity.pooled_residual_tests), expected)


def test_curvature_f_test(run, earners, baselines):
    f_tests = run(equity.curvature_f_test).set_index("metro_key")
    assert set(f_tests.index) == set(baselines)
    for metro, df in complete_groups(earners, [BURDEN, *LINEAR]):
        full = baselines[metro]
        restricted = Ols(df, LINEAR)
        rss_reduction = ((restricted.fitted - full.fitted) ** 2).sum()
        f_stat = safe_ratio(
            rss_reduction * full.dof, full.rss * (full.rank - restricted.rank)
        )
        assert f_tests.f_stat[metro] == pytest.approx(f_stat, nan_ok=True)


def test_tradeoff_grid(run, earners):
    bins, axis_stats = {}, {}
    for axis, col in {"commute": COMMUTE, "rent": BURDEN}.items():
        values = earners.groupby("metro_key")[col]
        low, high, median = map(values.transform, ("min", "max", "median"))
        bin_number = np.floor(20 * (earners[col] - low) / (high - low)) + 1
        bins[f"{axis}_bin"] = bin_number.clip(upper=20).where(low < high, 1)
        axis_stats |= {f"{axis}_lo": low, f"{axis}_hi": high, f"{axis}_median": median}
    df = stack_groupings(
        earners.assign(**bins, **axis_stats).dropna(subset=[COMMUTE, BURDEN])
    )
    expected = (
        df.groupby([*GROUP, *bins, *axis_stats]).size().reset_index(name="n_areas")
    )
    assert_same_rows(
        run(equity.group_tradeoff_grid),
        expected[[*GROUP, *bins, "n_areas", *axis_stats]],
    )


def test_pooled_models(run, output_of, pooled):
    expected = [
        {
            "model": name,
            "term": term,
            "coef": coef,
            "std_err": std_err,
            "p_value": fit.p_value(term),
        }
        | {
            "n": fit.n,
            "low_income_slope": fit.of(COMMUTE) + fit.of("commute_x_lowincome"),
        }
        for name, (fit, _) in pooled.items()
        for term, coef, std_err in zip(fit.terms, fit.coef, fit.std_err)
    ]
    assert_same_rows(run(equity.pooled_interaction_model), expected)
    csv_df = read_csv_folder(
        output_of(equity.pooled_interaction_model) / "coefficients.csv"
    )
    assert_same_rows(csv_df, expected)


def test_interaction_f_test(run, pooled):
    expected = []
    for name, (full, restricted) in pooled.items():
        f_stat = ((restricted.fitted - full.fitted) ** 2).sum() / (full.rss / full.dof)
        expected.append(
            {
                "model": name,
                "n": full.n,
                "df_restricted": restricted.dof,
                "df_full": full.dof,
            }
            | {"rss_restricted": restricted.rss, "rss_full": full.rss, "f_stat": f_stat}
            | {"p_value": brute_force.f_tail(f_stat, 1, full.dof)}
        )
    assert_same_rows(run(equity.interaction_f_test), expected)


def test_stratified_models(run, output_of, earners):
    expected = []
    for key, df in complete_groups(stack_groupings(earners), [BURDEN, *LINEAR], GROUP):
        fit = Ols(df, LINEAR)
        expected.append(
            dict(zip(GROUP, key))
            | {"n": fit.n, "r2": fit.r2, "adj_r2": fit.adj_r2}
            | {"commute_coef": fit.of(COMMUTE), "commute_pvalue": fit.p_value(COMMUTE)}
        )
    assert_same_rows(run(equity.stratified_models), expected)
    skipped = read_csv_folder(
        output_of(equity.stratified_models) / "skipped_groups.csv"
    )
    assert (
        len(skipped) + len(expected) == stack_groupings(earners).groupby(GROUP).ngroups
    )


def test_stratified_raw_coefficients(run, output_of, earners):
    strata = complete_groups(stack_groupings(earners), [BURDEN, *LINEAR], GROUP)
    coef_cols = ["intercept", "commute_coef", *(f"{term}_coef" for term in CONTROLS)]
    expected_rows = [(*key, len(df), *Ols(df, LINEAR).coef) for key, df in strata]
    query = equity.stratified_raw_coefficients
    assert_same_rows(
        run(query), pd.DataFrame(expected_rows, columns=[*GROUP, "n", *coef_cols])
    )
    assert (
        read_csv_folder(output_of(query) / "skipped_groups.csv").n_complete.max() < 10
    )


def test_standardized_coefficients(run, earners):
    long_commute_pct = earners.pct_commute_45_59.fillna(
        0
    ) + earners.pct_commute_60_plus.fillna(0)
    by_metro = earners.assign(pct_long_commute=long_commute_pct).groupby("metro_key")
    features = [COMMUTE, "pct_car", TRANSIT, "pct_long_commute"]
    zscores = {
        f"{name}_std": by_metro[name].transform(brute_force.zscores)
        for name in features
    }
    strata = complete_groups(
        stack_groupings(earners.assign(**zscores)), [BURDEN, *zscores], GROUP, 2
    )
    expected_rows = [
        (*key, len(df), *Ols(df, list(zscores)).coef) for key, df in strata
    ]
    expected = pd.DataFrame(expected_rows, columns=[*GROUP, "n", "intercept", *zscores])
    assert_same_rows(run(equity.stratum_coefficient_grid), expected)


def test_cv_stability_is_reproducible_from_saved_folds(run, output_of, earners):
    result = run(equity.equity_cv_stability)
    folds = (
        pd.read_parquet(output_of(equity.equity_cv_stability) / "folds")
        .set_index("row_id")
        .fold
    )
    expected_dfs = []
    for metro, df in complete_groups(earners, [BURDEN, *LINEAR]):
        scores = []
        for fold in (1, 2, 3):
            test_mask = df.row_id.map(folds) == fold
            assert test_mask.sum() == len(df) // 3 + (fold <= len(df) % 3)
            predicted = Ols(df[~test_mask], LINEAR).predict(df[test_mask])
            errors = brute_force.prediction_errors(df[test_mask][BURDEN], predicted)
            scores.append(
                {"metro_key": metro, "fold": fold, "n_test": test_mask.sum()} | errors
            )
        scores_df = pd.DataFrame(scores).drop(columns="mae")
        for metric in ("rmse", "r2"):
            values = scores_df[metric].to_numpy()
            scores_df = scores_df.assign(
                **{f"{metric}_mean": values.mean(), f"{metric}_std": values.std()}
            )
        expected_dfs.append(
            scores_df.assign(full_rmse=math.sqrt(Ols(df, LINEAR).rss / len(df)))
        )
    assert_same_rows(result, pd.concat(expected_dfs))


def test_equity_study(run, output_of, anova, baselines, pooled):
    pooled_fit = pooled["linear"][0]
    metrics = {
        "commute_coef": pooled_fit.of(COMMUTE),
        "low_income_coef": pooled_fit.of("low_income"),
        "interaction_coef": pooled_fit.of("commute_x_lowincome"),
        "r2": pooled_fit.r2,
        "adj_r2": pooled_fit.adj_r2,
    }
    rows = [("pooled", None, *metric) for metric in metrics.items()]
    for metro, fit in baselines.items():
        rows += [
            ("baseline", metro, "commute_coef", fit.of(COMMUTE)),
            ("baseline", metro, "r2", fit.r2),
        ]
    by_category = anova[anova.split_by == CATEGORY]
    rows += [
        ("anova", row.metro_key, row.outcome, row.f_stat)
        for row in by_category.itertuples()
    ]
    expected = pd.DataFrame(
        rows, columns=["section", "metro_key", "metric", "estimate"]
    )
    assert_same_rows(run(equity.equity_study), expected)

    output_dir = output_of(equity.equity_study)
    findings = read_csv_folder(output_dir / "findings.csv")
    assert (findings.metric == "rmse_mean").sum() == len(baselines)
    assert len(read_csv_folder(output_dir / "anova.csv")) == len(anova)


def test_group_summary_csv_rounds_half_to_even(run, output_of):
    summary = run(equity.group_summary)
    csv_df = read_csv_folder(output_of(equity.group_summary) / "group_summary.csv")
    assert_same_rows(csv_df.fillna({"metro_key": ""}), summary.round(3), GROUP, rtol=0)

"""Tests for the hypothesis testing and regression operators against known results."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from arealens.operators import hypothesis, regression
from arealens.operators.regression import Design, Factor, moments
from arealens.runtime import lookups
from arealens.runtime.iteration import ConvergenceError
from tests import brute_force
from tests.brute_force import BURDEN, COMMUTE
from tests.comparing import to_pandas, collect_sorted_rows, values
from tests.odd_rows import make_area_rows


def close(expected):
    return pytest.approx(expected, abs=1e-6)


def test_anova(twelve):
    (row,) = hypothesis.anova(twelve, "g", ["y"]).collect()
    assert row == ("y", 12, 3, close(20.742322), close(0.000426456), "***")


def test_pairwise_student_and_welch_t_tests(twelve):
    student = collect_sorted_rows(hypothesis.pairwise_student(twelve, "g", "y"))[0]
    assert student == (
        "a",
        "b",
        4,
        5,
        close(-5.8),
        close(-3.209511),
        close(0.014868),
        "*",
    )
    welch = collect_sorted_rows(
        hypothesis.pairwise_welch(twelve, "g", "y", adjust=True)
    )[0]
    assert welch[5:] == (close(-3.344917), close(0.012458), close(0.037375), "*")


def test_p_value_adjustment_counts_skipped_pairs(twelve):
    results = collect_sorted_rows(
        hypothesis.pairwise_welch(twelve.where("x <= 10"), "g", "y", adjust=True)
    )
    assert [row[-2:] for row in results] == [(close(0.037375), "*")] + [
        (None, "too few obs")
    ] * 2


def test_pairwise_student_rejects_high_cardinality_labels(spark):
    df = spark.range(1_001).selectExpr("id", "id AS y", "id DIV 2 AS g")
    with pytest.raises(ValueError, match="at most 1000 labels"):
        hypothesis.pairwise_student(df, "id", "y")
    assert hypothesis.pairwise_student(df, "id", "y", ["g"]).count() == 500


def test_ols_matches_known_results_and_spark_ml(twelve):
    model = regression.ols(twelve, "y", ["x", "w"])
    coef_pdf = to_pandas(regression.coef_table(model))
    assert list(coef_pdf.term) == ["Intercept", "x", "w"]
    assert list(coef_pdf.coef) == close([-0.357293, 1.491410, 0.114569])
    assert list(coef_pdf.std_err) == close([1.652330, 0.235188, 0.334562])
    metrics = regression.fit_metrics(model).select("r2", "adj_r2", "aic", "bic").first()
    assert metrics == close((0.862506, 0.831951, 58.009075, 59.463795))
    assert regression.residual_tests(twelve, model, "x").first().durbin_watson == close(
        2.986042
    )

    features_df = VectorAssembler(inputCols=["x", "w"], outputCol="features").transform(
        twelve
    )
    *slope_p_values, intercept_p_value = (
        LinearRegression(labelCol="y").fit(features_df).summary.pValues
    )
    assert list(coef_pdf.p_value) == close([intercept_p_value, *slope_p_values])


def test_hc3_robust_standard_errors(twelve):
    coef_df = regression.coef_table(regression.ols_hc3(twelve, "y", ["x", "w"]))
    assert values(coef_df, "std_err") == close([1.299961, 0.277981, 0.343916])


def test_nested_f_test(twelve):
    result = regression.nested_f_test(twelve, "y", ["x"], ["x", "w"]).first()
    assert (result.df_restricted, result.df_full) == (10, 9)
    assert (result.f_stat, result.p_value) == close((0.117268, 0.739878))


def test_variance_inflation_factors(twelve):
    expected = [(name, close(4.596713), close(1.328717)) for name in "wx"]
    assert collect_sorted_rows(regression.vif(twelve, ["x", "w"])) == expected


def test_saturated_model_has_coefficients_but_no_inference(twelve):
    model = regression.ols(twelve.where("x <= 2"), "y", ["x"])
    rows = regression.coef_table(model, ["r2", "adj_r2", "aic"]).collect()
    assert [row[1:] for row in rows] == [
        (close(coef), *[None] * 5, 1, None, None) for coef in (0, 2)
    ]


def test_ols_fits_extreme_predictor_and_reports_group_on_response_overflow(twelve):
    df = twelve.selectExpr("g", "y", "IF(x = 1, 1e200, w) AS w")
    coefs = dict(
        regression.ols(df, "y", ["w"], ["g"]).table.select("g", "coef").collect()
    )
    assert len(coefs) == 3 and np.multiply(coefs["a"], [1, 1e200]) == close(
        [14 / 3, 2 - 14 / 3]
    )
    with pytest.raises(Exception, match=r"(?s)too large.*group \{'g': 'a'\}"):
        regression.ols(df, "w", ["y"], ["g"])


def test_ols_preserves_rank_and_precision_with_sentinel_value(frame):
    pdf = pd.DataFrame(make_area_rows("m", 664, 0))[
        [BURDEN, COMMUTE, *brute_force.CONTROLS]
    ]
    pdf.loc[300, COMMUTE] = -666_666_666
    pdf["commute_sq"] = pdf[COMMUTE] ** 2
    expected = brute_force.Ols(pdf, brute_force.BASELINE_TERMS)
    fit = regression.ols(
        frame(**pdf).repartition(3), BURDEN, brute_force.BASELINE_TERMS
    ).table.first()
    assert fit.design_rank == expected.rank == 6
    np.testing.assert_allclose(fit.coef, expected.coef, rtol=1e-6)
    np.testing.assert_allclose(fit.std_err, expected.std_err, rtol=1e-6)


def test_per_partition_factors_are_merged_in_multiple_rounds(twelve, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(moments, "MERGE_FAN_IN", 2)
    cells = regression.cell_moments(twelve.repartition(4), ["x", "w", "y"], [])
    assert cells.table.count() == 1
    model = regression.ols_of_cells(cells, "y", ["x", "w"])
    assert model.table.first().coef == close([-0.357293, 1.491410, 0.114569])


def test_ols_preserves_precision_with_extreme_scales_and_offsets(frame):
    rng = np.random.default_rng(2)
    a, b, noise = rng.normal(size=(3, 5_000))
    df = frame(a=1e8 + a, b=1e-9 * b, y=2 * a - 3 * b + noise).repartition(6)
    expected = np.linalg.lstsq(np.c_[np.ones(5_000), a, b], 2 * a - 3 * b + noise)[0]
    (coef,) = values(regression.ols(df, "y", ["a", "b"]).table, "coef")
    assert coef[1:] == pytest.approx(expected[1:] * [1, 1e9], rel=1e-7)


def test_predict_with_factor_interactions(twelve):
    design = Design(["x"], [Factor("g", "group", {"x": "x"}, order=["c"])])
    model = regression.ols(twelve, "y", design)
    assert values(model.table, "terms") == [
        ["Intercept", "x", "group=a", "x:group=a", "group=b", "x:group=b"]
    ]
    for _, pdf in to_pandas(regression.predict(twelve, model)).groupby("g"):
        np.testing.assert_allclose(
            pdf.fitted, np.polyval(np.polyfit(pdf.x, pdf.y, 1), pdf.x)
        )
        np.testing.assert_allclose(pdf.fitted + pdf.residual, pdf.y)


def test_predict_returns_null_for_missing_model_or_predictor(twelve, frame):
    model = regression.ols(twelve, "y", ["w"], ["g"], min_n=4)
    new_df = frame(g=["a", "a", "c"], w=[1.0, float("nan"), 1.0])
    fitted = values(regression.predict(new_df, model, how="left"), "fitted")
    assert fitted == [close(4 + 1.25 * 7 / 6.75), None, None]


def test_fold_assignment_is_independent_of_partitioning(spark):
    df = spark.range(103)
    folds = collect_sorted_rows(regression.assign_folds(df, 5, "id"))
    assert np.bincount([fold for _, fold in folds]).tolist() == [0, 21, 21, 21, 20, 20]
    assert (
        collect_sorted_rows(regression.assign_folds(df.repartition(7), 5, "id"))
        == folds
    )


def test_quantile_regression_with_single_predictor(twelve):
    fits_df = regression.quantile_regression(twelve, "y", ["x"]).table.select(
        "tau", "coef", "loss"
    )
    assert collect_sorted_rows(fits_df) == [
        (0.25, close([-1.5, 1.5]), close(7.75)),
        (0.5, close([0.555556, 1.444444]), close(10.111111)),
        (0.75, close([0.666667, 1.666667]), close(7.333333)),
    ]


def test_quantile_regression_raises_when_not_converged(twelve):
    with pytest.raises(ConvergenceError, match="'g': 'b'"):
        regression.quantile_regression(twelve, "y", ["w"], [0.25], ["g"], max_passes=1)


def test_quantile_regression_with_two_predictors_matches_brute_force_loss(twelve):
    pdf = to_pandas(twelve)
    design = np.c_[np.ones(12), pdf.x, pdf.w]
    y = pdf.y.to_numpy()
    candidate_coefs = [
        np.linalg.lstsq(design[[*indices]], y[[*indices]])[0]
        for indices in combinations(range(12), 3)
    ]
    min_loss = min(
        brute_force.pinball_loss(y - design @ coef, 0.3) for coef in candidate_coefs
    )
    model = regression.quantile_regression(twelve, "y", ["x", "w"], [0.3])
    assert values(model.table, "loss") == close([min_loss])


def test_quantile_regression_converges_on_large_edge_case_groups(frame):
    rng, size = np.random.default_rng(3), 6_144
    x = rng.lognormal(size=size)
    noise = rng.normal(size=size)
    mask = np.arange(size) % 3 > 0
    groups = {
        "fan": (x, 1 + x * noise),
        "heavy_tails": (x, x + rng.standard_cauchy(size) ** 3),
        "copies": (x * mask, noise * mask),
        "mostly_on_a_line": (x, 2 * x + noise * ~mask),
        "on_a_line": (x, 3 - x),
        "lattice": (x.round(), (x + noise).round()),
        "one_far_point": (np.r_[x[1:], 1e7], noise),
    }
    pdf = pd.concat(
        pd.DataFrame({"g": g, "x": xs, "y": ys}) for g, (xs, ys) in groups.items()
    )
    fits = regression.quantile_regression(
        frame(**pdf), "y", ["x"], [0.1, 0.5], ["g"]
    ).table.collect()
    assert len(fits) == 2 * len(groups)
    for fit in fits:
        xs, ys = groups[fit.g]
        min_loss = brute_force.min_pinball_loss(xs, ys, fit.tau)
        assert fit.converged, fit
        assert fit.loss == pytest.approx(
            brute_force.pinball_loss(ys - np.polyval(fit.coef[::-1], xs), fit.tau),
            rel=1e-10,
            abs=1e-9,
        )
        assert fit.lower_bound * (1 - 1e-9) - 1e-9 <= min_loss
        assert fit.loss <= min_loss * 1.0001 + 1e-9

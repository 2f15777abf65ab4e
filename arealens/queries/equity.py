"""Income and race disparity queries, limited to areas with a reported income unless noted.

A group is a demographic category or an income quintile within a metro, as given by ``split_by``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from arealens.functions.labels import (
    majority_label,
    format_percent,
    plurality_label,
    significance_stars,
)
from arealens.operators import hypothesis, regression
from arealens.operators.cleaning import round_numeric
from arealens.operators.reshape import to_wide
from arealens.operators.summaries import value_counts
from arealens.plans import cohorts, equity
from arealens.plans.columns import (
    BURDEN,
    BY_METRO,
    COMMUTE,
    INCOME,
    METRO,
    MIN_MODEL_ROWS,
    ROW_ID,
)
from arealens.runtime.lookups import materialize
from arealens.runtime.storage import new_temp_path
from arealens.runtime.tasks import run_concurrently
from arealens.sources.sinks import write_csv
from arealens.sources.tables import read_table


def equity_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the group tests and the pooled and per-metro models; return the key findings."""
    areas = read_table(spark, data_dir, "areas")
    return equity.run_equity_study(areas, output_dir or new_temp_path(spark, "equity"))


def disparity_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the disparity tables; return adjusted Welch tests between demographic categories."""
    areas = read_table(spark, data_dir, "areas")
    return equity.run_disparity_study(
        areas, output_dir or new_temp_path(spark, "disparity")
    )


def demographic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every area with its majority and plurality group, even if income is not reported."""
    return read_table(spark, data_dir, "areas").select(
        ROW_ID,
        METRO,
        majority_label(cohorts.LABEL_SHARES).alias("majority_label"),
        plurality_label(cohorts.LABEL_SHARES).alias("plurality_label"),
    )


def plurality_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count areas by metro and plurality group, regardless of income, with pie chart captions."""
    counts = value_counts(
        demographic_labels(spark, data_dir), "plurality_label", BY_METRO
    )
    return counts.withColumnRenamed("n_rows", "n_areas").withColumn(
        "caption", format_percent("pct")
    )


def income_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign within-metro income quintiles and report metros with duplicate bin edges."""
    areas = read_table(spark, data_dir, "areas").select(ROW_ID, METRO, INCOME)
    edges = cohorts.income_edges(areas)
    target_dir = output_dir or new_temp_path(spark, "income-groups")
    write_csv(
        cohorts.income_thresholds(edges.where("repeated")),
        f"{target_dir}/repeated_edges.csv",
    )
    return cohorts.income_groups(areas, edges)


def income_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dollar thresholds of each metro's income quintiles."""
    return cohorts.income_thresholds(
        cohorts.income_edges(read_table(spark, data_dir, "areas"))
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's long-commute share, within-metro z-scores and combined pressure score."""
    areas = read_table(spark, data_dir, "areas")
    features = cohorts.standardized_features(areas)
    return features.select(ROW_ID, METRO, *features.columns[len(areas.columns) :])


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metro's shares by demographic category, income quintile and source segment."""
    areas = read_table(spark, data_dir, "areas")
    return cohorts.segment_shares(areas, cohorts.income_edges(areas))


def group_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize rent burden, commuting and transit by group, and write a rounded copy to CSV."""
    segmented_df = _load_segmented_areas(spark, data_dir)
    group_stats = run_concurrently(
        spark,
        lambda: equity.outcome_moments(segmented_df),
        lambda: equity.group_quartiles(segmented_df),
    )
    summary = materialize(equity.group_summary(*group_stats))
    target_dir = output_dir or new_temp_path(spark, "group-summary")
    write_csv(
        round_numeric(summary, equity.SUMMARY_DIGITS), f"{target_dir}/group_summary.csv"
    )
    return summary


def group_pressure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's deviation from the metro mean for rent burden and commute time."""
    return equity.group_pressure(_moments(spark, data_dir, [BURDEN, COMMUTE]))


def group_quadrant_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which groups carry both high rents and long commutes, by their own metro's medians."""
    return equity.group_quadrants(_load_segmented_areas(spark, data_dir))


def group_tradeoff_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each group's areas on a grid of rent burden by commute time, with median lines."""
    return equity.tradeoff_grid(_load_segmented_areas(spark, data_dir))


def transit_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of transit density and transit use for each group."""
    return equity.transit_boxes(_load_segmented_areas(spark, data_dir))


def long_commute_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each metro's groups by their mean share of commutes of 45 minutes or more."""
    return equity.long_commute_ranking(
        _moments(spark, data_dir, [cohorts.LONG_COMMUTE])
    )


def group_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one-way ANOVA on rent burden, commuting and transit across each metro's groups."""
    return equity.group_anova(_moments(spark, data_dir, equity.OUTCOMES))


def pairwise_student_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise pooled-variance t-tests of rent burden between each metro's categories."""
    rows = cohorts.with_category(
        read_table(spark, data_dir, "areas").where(cohorts.HAS_INCOME)
    )
    return hypothesis.pairwise_student(rows, cohorts.CATEGORY, BURDEN, BY_METRO)


def baseline_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-metro coefficients for rent burden on commute, its square and three controls."""
    return regression.coef_table(
        equity.baseline_model(read_table(spark, data_dir, "areas"))
    )


def baseline_significance_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the baseline model's significance stars into a metro-by-term table."""
    significance_df = baseline_coefficients(spark, data_dir).withColumn(
        "sig", significance_stars("p_value")
    )
    return to_wide(significance_df, BY_METRO, "term", "sig", equity.BASELINE_TERMS)


def baseline_fit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline model's fit metrics for each metro."""
    return regression.fit_metrics(
        equity.baseline_model(read_table(spark, data_dir, "areas"))
    )


def curvature_f_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a nested F-test for the squared commute term in each metro's baseline model."""
    rows = equity.baseline_rows(read_table(spark, data_dir, "areas"))
    designs = equity.LINEAR_TERMS, equity.BASELINE_TERMS
    tests = regression.nested_f_test(rows, BURDEN, *designs, BY_METRO)
    return tests.where(f"n >= {MIN_MODEL_ROWS}")


def residual_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each baseline model for non-normal or autocorrelated residuals and ill-conditioning."""
    areas = read_table(spark, data_dir, "areas")
    model = equity.baseline_model(areas)
    return regression.residual_tests(equity.baseline_rows(areas), model, ROW_ID)


def pooled_interaction_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a pooled rent burden model with metro fixed effects and a low-income commute interaction.

    The coefficients are returned and also written to CSV.
    """
    coefficients = equity.pooled_coefficients(
        _pooled(_load_model_rows(spark, data_dir))
    )
    write_csv(
        coefficients,
        f"{output_dir or new_temp_path(spark, 'pooled-model')}/coefficients.csv",
    )
    return coefficients


def interaction_f_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run F-tests for the interaction of low income and commute time in the pooled models."""
    return equity.interaction_tests(_pooled(_load_model_rows(spark, data_dir)))


def pooled_residual_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check both pooled models for non-normal or autocorrelated residuals and ill-conditioning."""
    rows = _load_model_rows(spark, data_dir)
    models = regression.fit_absorbed(
        equity.metro_level_moments(rows), BURDEN, equity.POOLED_DESIGNS
    )
    return regression.residual_tests(rows, models, ROW_ID)


def stratified_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the commute effect on rent burden per group, and report groups too small to fit."""
    return equity.commute_effects(_fit_stratified_models(spark, data_dir, output_dir))


def stratified_raw_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each group's unstandardized coefficients, and report groups too small to fit."""
    return equity.raw_coefficients(_fit_stratified_models(spark, data_dir, output_dir))


def stratum_coefficient_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardized coefficients as a group-by-term grid per metro, for heat maps."""
    return equity.standardized_coefficients(_load_segmented_areas(spark, data_dir))


def equity_cv_stability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each metro's linear model for stability over three folds; publish fold assignments."""
    areas = read_table(spark, data_dir, "areas")
    return equity.run_stability_check(
        areas, output_dir or new_temp_path(spark, "stability")
    )


def _load_segmented_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.segment(read_table(spark, data_dir, "areas"))


def _moments(spark: SparkSession, data_dir: str, outcomes: Sequence[str]) -> DataFrame:
    return equity.outcome_moments(_load_segmented_areas(spark, data_dir), outcomes)


def _load_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return equity.model_rows(_load_segmented_areas(spark, data_dir))


def _pooled(rows: DataFrame) -> regression.LinearModel:
    return equity.pooled_models(equity.metro_level_moments(rows))


def _fit_stratified_models(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> regression.LinearModel:
    segmented_df = _load_segmented_areas(spark, data_dir)
    report_path = f"{output_dir or new_temp_path(spark, 'strata')}/skipped_groups.csv"
    moments, _ = run_concurrently(
        spark,
        lambda: equity.model_cell_moments(
            equity.model_rows(segmented_df), cohorts.GROUPINGS
        ),
        lambda: write_csv(equity.skipped_strata(segmented_df), report_path),
    )
    return equity.stratified_models(moments)

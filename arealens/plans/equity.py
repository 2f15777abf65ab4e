"""Analyze differences in rent burden, commutes and transit access by income and race.

Arguments named ``segmented`` are the output of ``cohorts.segment``. ``moments`` and ``cells`` are
small aggregates of that DataFrame, reused across several of a study's output tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from arealens.functions.numeric import sum_shares
from arealens.operators import hypothesis, regression, summaries
from arealens.operators.cleaning import complete_cases, is_complete_sql, round_numeric
from arealens.operators.distributions import box_stats, scatter_axes, scatter_grid
from arealens.operators.regression import (
    Absorbed,
    CellMoments,
    LevelMoments,
    LinearModel,
)
from arealens.operators.regression.linear import term_sql
from arealens.operators.regression.reports import FIT_METRICS
from arealens.operators.regression.validation import CrossValidation
from arealens.operators.reshape import union_tagged
from arealens.operators.scaling import pressure_profile, zscore
from arealens.plans import cohorts
from arealens.plans.cohorts import BY_GROUP, CATEGORY, LONG_COMMUTE, explode_groupings
from arealens.plans.columns import (
    BURDEN,
    BY_METRO,
    COMMUTE,
    COMMUTE_SQUARED,
    LONG_COMMUTE_PARTS,
    METRO,
    MIN_MODEL_ROWS,
    ROW_ID,
    TRANSIT,
)
from arealens.plans.exploration import pressure_quadrants
from arealens.runtime.lookups import join_summary, materialize
from arealens.runtime.tasks import run_concurrently, once
from arealens.sources.sinks import write_bundle

OUTCOMES = (BURDEN, COMMUTE, LONG_COMMUTE, TRANSIT)
TRANSIT_MEASURES = (TRANSIT, "pct_transit")
DISPARITY_OUTCOMES = (BURDEN, COMMUTE, "pct_car")

CONTROLS = ("pct_car", TRANSIT, "total_pop")
LINEAR_TERMS = (COMMUTE, *CONTROLS)
BASELINE_TERMS = (COMMUTE, *COMMUTE_SQUARED, *CONTROLS)
STANDARDIZED_TERMS = (COMMUTE, "pct_car", TRANSIT, LONG_COMMUTE)

INTERACTION = "commute_x_lowincome"
METRO_EFFECTS = Absorbed(BY_METRO, "metro")
_POOLED = (COMMUTE, "low_income", INTERACTION, *CONTROLS)
POOLED_DESIGNS = {"linear": _POOLED, "quadratic": (*_POOLED, *COMMUTE_SQUARED)}
_MODEL_VARIABLES = (*POOLED_DESIGNS["quadratic"], BURDEN)
_PRODUCT_TERMS = {**COMMUTE_SQUARED, INTERACTION: (COMMUTE, "low_income")}
_BY_SPLIT = (METRO, "split_by")

FOLDS = 3
SUMMARY_DIGITS = 3
MIN_DISPARITY_STRATUM_ROWS = 5


def outcome_moments(
    segmented: DataFrame, outcomes: Sequence[str] = (*OUTCOMES, "coded")
) -> DataFrame:
    """Compute the per-group moments used for summaries, tests, pressure scores and rankings.

    The ``coded`` outcome is non-null for areas that have an area code.
    """
    df = segmented.selectExpr("*", "IF(zcta5ce IS NULL, NULL, 1D) AS coded")
    df = explode_groupings(df, outcomes)
    return materialize(hypothesis.group_moments(df, "group_label", outcomes, _BY_SPLIT))


def group_quartiles(
    segmented: DataFrame, measures: Sequence[str] = OUTCOMES
) -> DataFrame:
    """Compute per-group quartiles, identifying each measure by its index."""
    return materialize(
        summaries.quartiles(explode_groupings(segmented, measures), measures, BY_GROUP)
    )


def group_summary(moments: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Return each group's outcome means, medians, standard deviations and coded area count."""
    moments = moments.withColumnRenamed("label", "group_label")
    summary = summaries.group_summary(moments, quartiles, OUTCOMES, "coded", BY_GROUP)
    return summary.withColumnRenamed("n_keyed", "n_zctas")


def group_anova(moments: DataFrame) -> DataFrame:
    """Run a one-way ANOVA of each outcome across a metro's groups, for both groupings."""
    return hypothesis.anova_from_moments(moments, _BY_SPLIT).where(
        col("outcome").isin(*OUTCOMES)
    )


def burden_t_tests(moments: DataFrame) -> DataFrame:
    """Run pairwise Student's t-tests of rent burden between each metro's demographic categories."""
    burden_moments = moments.where(f"split_by = '{CATEGORY}' AND outcome = '{BURDEN}'")
    return hypothesis.pairwise_student_from_moments(burden_moments, BY_METRO)


def group_pressure(moments: DataFrame) -> DataFrame:
    """Compute each group's rent burden and commute z-scores relative to its metro."""
    profile = pressure_profile(moments, [BURDEN, COMMUTE], _BY_SPLIT)
    return profile.toDF(*BY_GROUP, "n_areas", "rent_zscore", "commute_zscore")


def long_commute_ranking(moments: DataFrame) -> DataFrame:
    """Each metro's groups in order of their mean share of long commutes."""
    means = moments.where(f"outcome = '{LONG_COMMUTE}'").select(
        *_BY_SPLIT, "label", "n", "mean"
    )
    ranked = summaries.ranked_means(means, "label", _BY_SPLIT)
    return ranked.toDF(*BY_GROUP, "n", "mean_long_commute", "rank_no")


def tradeoff_grid(segmented: DataFrame, bins: int = 20) -> DataFrame:
    """Bin each group's areas by commute time and rent burden, using metro-wide axes."""
    axes = scatter_axes(segmented, COMMUTE, BURDEN, BY_METRO)
    exploded = explode_groupings(segmented, [COMMUTE, BURDEN])
    grid = scatter_grid(exploded, COMMUTE, BURDEN, axes, bins, BY_GROUP)
    axis_cols = (
        f"{axis}_{stat}"
        for axis in ("commute", "rent")
        for stat in ("lo", "hi", "median")
    )
    return grid.toDF(*BY_GROUP, "commute_bin", "rent_bin", "n_areas", *axis_cols)


def group_quadrants(segmented: DataFrame) -> DataFrame:
    """Compute each group's pressure quadrant shares, split at its metro's medians."""
    exploded = explode_groupings(segmented, [BURDEN, COMMUTE])
    shares = pressure_quadrants(exploded, BY_GROUP, median_by=[METRO, "split_by"])
    return shares.drop("commute_median", "rent_median")


def transit_boxes(
    segmented: DataFrame, quartiles: DataFrame | None = None
) -> DataFrame:
    """Compute box plot statistics of transit density and transit use for each group with data."""
    exploded = explode_groupings(segmented, TRANSIT_MEASURES)
    return box_stats(exploded, TRANSIT_MEASURES, BY_GROUP, quartiles).where("n > 0")


def baseline_rows(areas: DataFrame) -> DataFrame:
    """Filter to areas with income data and add the baseline terms. No quintiles are needed."""
    return regression.design_terms(areas.where(cohorts.HAS_INCOME), COMMUTE_SQUARED)


def baseline_model(areas: DataFrame) -> LinearModel:
    """Regress burden on commute, its square and the controls per metro, from unsegmented areas."""
    return regression.ols(
        baseline_rows(areas), BURDEN, BASELINE_TERMS, BY_METRO, MIN_MODEL_ROWS
    )


def model_rows(segmented: DataFrame) -> DataFrame:
    """Select complete cases for the rent burden models and add squared and interaction terms."""
    return regression.design_terms(
        complete_cases(segmented, [BURDEN, *LINEAR_TERMS]), _PRODUCT_TERMS
    )


def model_cell_moments(df: DataFrame, keys: Sequence[str] = ()) -> CellMoments:
    """Compute moments for all models by metro and ``keys`` in one scan of :func:`model_rows`."""
    return regression.cell_moments(df, _MODEL_VARIABLES, [METRO, *keys])


def metro_level_moments(source: DataFrame | CellMoments) -> LevelMoments:
    """Compute pooled-model moments from :func:`model_rows`, or from cell moments without a scan."""
    if isinstance(source, CellMoments):
        return regression.level_moments_of_cells(source, METRO_EFFECTS)
    return regression.level_moments(source, _MODEL_VARIABLES, METRO_EFFECTS)


def pooled_models(
    metro_moments: LevelMoments, design_names: Sequence[str] = tuple(POOLED_DESIGNS)
) -> LinearModel:
    """Fit the named designs across metros, plus ``_restricted`` variants with no interaction."""
    designs = {name: POOLED_DESIGNS[name] for name in design_names}
    for name in design_names:
        designs[f"{name}_restricted"] = [
            term for term in designs[name] if term != INTERACTION
        ]
    return regression.fit_absorbed(metro_moments, BURDEN, designs)


def pooled_coefficients(pooled: LinearModel) -> DataFrame:
    """Return the :func:`pooled_models` coefficients and the commute slope of low-income areas."""
    slope_sql = f"{term_sql('coef', COMMUTE)} + {term_sql('coef', INTERACTION)} AS low_income_slope"
    table = regression.coef_table(
        pooled.where("NOT endswith(model, '_restricted')"), ["n", slope_sql]
    )
    return table.drop("t_stat", "ci_lower", "ci_upper")


def interaction_tests(pooled: LinearModel) -> DataFrame:
    """Run nested F-tests of the commute by low-income interaction in :func:`pooled_models`."""
    model_pairs = {name: f"{name}_restricted" for name in POOLED_DESIGNS}
    return regression.compare_nested(pooled, model_pairs).where("df_full IS NOT NULL")


def stratified_models(cells: CellMoments, min_n: int = MIN_MODEL_ROWS) -> LinearModel:
    """Fit a rent burden model per group, from cell moments keyed by both groupings."""
    moment_cols = [name for name in cells.table.columns if name.startswith("_")]
    group_cells = replace(cells, table=explode_groupings(cells.table, moment_cols))
    return regression.ols_of_cells(group_cells, BURDEN, LINEAR_TERMS, BY_GROUP, min_n)


def commute_effects(models: LinearModel) -> DataFrame:
    """Return the fit metrics and commute effect for each of :func:`stratified_models`."""
    effects = regression.focus_table(models, COMMUTE)
    return effects.withColumnsRenamed(
        {"coef": "commute_coef", "p_value": "commute_pvalue"}
    )


def raw_coefficients(models: LinearModel) -> DataFrame:
    """Return :func:`stratified_models` coefficients with a row per group and a column per term."""
    coef_cols = ["intercept", "commute_coef", *(f"{term}_coef" for term in CONTROLS)]
    coef_exprs = (f"coef[{i}] AS {name}" for i, name in enumerate(coef_cols))
    return models.table.selectExpr(*BY_GROUP, "n", *coef_exprs)


def skipped_strata(segmented: DataFrame, min_n: int = MIN_MODEL_ROWS) -> DataFrame:
    """Return the groups that have too few complete rows for :func:`stratified_models`."""
    variables = [BURDEN, *LINEAR_TERMS]
    conditions = {"n_complete": is_complete_sql(segmented, variables)}
    counts = summaries.row_counts(
        explode_groupings(segmented, variables), conditions, BY_GROUP
    )
    return counts.where(f"n_complete < {min_n}")


def standardized_coefficients(segmented: DataFrame, min_n: int = 2) -> DataFrame:
    """Return each group's rent burden coefficients, with predictors standardized per metro."""
    filled = segmented.withColumn(
        LONG_COMMUTE, sum_shares(LONG_COMMUTE_PARTS, null_as_zero=True)
    )
    terms = [f"{term}_std" for term in STANDARDIZED_TERMS]
    exploded = explode_groupings(
        zscore(filled, STANDARDIZED_TERMS, BY_METRO), [BURDEN, *terms]
    )
    return regression.ols(exploded, BURDEN, terms, BY_GROUP, min_n).table.selectExpr(
        *BY_GROUP,
        "n",
        *(f"coef[{i}] AS {term}" for i, term in enumerate(["intercept", *terms])),
    )


def cross_validation(areas: DataFrame) -> CrossValidation:
    """Run three-fold cross-validation of each metro's linear model on unsegmented areas."""
    areas_with_income = areas.where(cohorts.HAS_INCOME)
    return regression.cross_validate(
        areas_with_income,
        BURDEN,
        LINEAR_TERMS,
        FOLDS,
        ROW_ID,
        BY_METRO,
        min_n=MIN_MODEL_ROWS,
    )


def run_stability_check(areas: DataFrame, output_dir: str) -> DataFrame:
    """Write fold assignments and return per-fold RMSE with its summary and the in-sample RMSE."""
    areas_with_income = areas.where(cohorts.HAS_INCOME)
    validation, full_model = run_concurrently(
        areas.sparkSession,
        lambda: cross_validation(areas),
        lambda: regression.ols(
            areas_with_income, BURDEN, LINEAR_TERMS, BY_METRO, MIN_MODEL_ROWS
        ),
    )
    tables = {"folds": lambda: validation.predictions.select(ROW_ID, METRO, "fold")}
    write_bundle(areas.sparkSession, tables, output_dir)
    fold_metrics = join_summary(validation.folds, validation.summary(), BY_METRO)
    in_sample_rmse = full_model.table.selectExpr(METRO, "sqrt(rss / n) AS full_rmse")
    return join_summary(fold_metrics, in_sample_rmse, BY_METRO).drop(
        "mae", "mae_mean", "mae_std"
    )


def key_findings(
    pooled: LinearModel, baseline: LinearModel, anova: DataFrame
) -> DataFrame:
    """Return the equity study's key metrics, one row per ``section``, metro and ``metric``."""
    metro_metrics = {"commute_coef": term_sql("coef", COMMUTE), "r2": FIT_METRICS["r2"]}
    pooled_metrics = metro_metrics | {
        "low_income_coef": term_sql("coef", "low_income"),
        "interaction_coef": term_sql("coef", INTERACTION),
        "adj_r2": FIT_METRICS["adj_r2"],
    }
    category_anova = anova.where(f"split_by = '{CATEGORY}'")
    sections = {
        "pooled": _unpivot_findings(
            pooled.table.where("model = 'linear'"), (), pooled_metrics
        ),
        "baseline": _unpivot_findings(baseline.table, BY_METRO, metro_metrics),
        "anova": category_anova.selectExpr(
            METRO, "outcome AS metric", "f_stat AS estimate"
        ),
    }
    return union_tagged(sections, "section").select(
        "section", METRO, "metric", "estimate"
    )


def run_equity_study(
    areas: DataFrame, output_dir: str, category: Column | None = None
) -> DataFrame:
    """Segment the areas, write the group tests and models, and return the key findings.

    The written findings also include each metro's cross-validation error. ``category`` overrides
    the majority label, for example with ``labels.plurality_label``. All group statistics share one
    aggregation and one quartile computation, and all models and folds share one set of moments.
    """
    segmented = cohorts.segment(areas, category=category)
    moments = once(lambda: outcome_moments(segmented))
    # The last outcome is also the first transit measure, so the box plots need only one more.
    quartiles = once(
        lambda: group_quartiles(segmented, [*OUTCOMES, *TRANSIT_MEASURES[1:]])
    )
    transit_index = col("_column") - OUTCOMES.index(TRANSIT)
    rows_with_folds = once(
        lambda: regression.assign_folds(model_rows(segmented), FOLDS, ROW_ID, BY_METRO)
    )
    cells = once(
        lambda: model_cell_moments(rows_with_folds(), [*cohorts.GROUPINGS, "fold"])
    )
    pooled = once(lambda: pooled_models(metro_level_moments(cells()), ["linear"]))
    baseline = once(lambda: _fit_baseline_from_cells(cells()))
    stratified = once(lambda: stratified_models(cells()))
    anova = once(lambda: materialize(group_anova(moments())))

    def build_findings_report() -> DataFrame:
        error_metrics = {name: name for name in ("rmse_mean", "rmse_std")}
        validation = regression.validate_folds(
            rows_with_folds(), BURDEN, LINEAR_TERMS, BY_METRO, MIN_MODEL_ROWS, cells()
        )
        cv_findings = _unpivot_findings(validation.summary(), BY_METRO, error_metrics)
        findings = key_findings(pooled(), baseline(), anova())
        return findings.unionByName(
            cv_findings.withColumn("section", lit("cross_validation"))
        )

    tables = {
        "findings.csv": build_findings_report,
        "pooled_coefficients.csv": lambda: pooled_coefficients(pooled()),
        "interaction_test": lambda: interaction_tests(pooled()),
        "baseline_coefficients": lambda: regression.coef_table(
            baseline(), ["n", "r2", "adj_r2"]
        ),
        "anova.csv": anova,
        "group_summary.csv": lambda: round_numeric(
            group_summary(moments(), quartiles()), SUMMARY_DIGITS
        ),
        "burden_t_tests": lambda: burden_t_tests(moments()),
        "stratified_models": lambda: commute_effects(stratified()),
        "stratified_coefficients": lambda: raw_coefficients(stratified()),
        "group_pressure": lambda: group_pressure(moments()),
        "transit_boxes": lambda: transit_boxes(
            segmented, quartiles().withColumn("_column", transit_index)
        ),
        "long_commutes": lambda: long_commute_ranking(moments()),
    }
    write_bundle(areas.sparkSession, tables, output_dir)
    return key_findings(pooled(), baseline(), anova())


def run_disparity_study(areas: DataFrame, output_dir: str) -> DataFrame:
    """Write each metro's composition and stratified models, and return Welch's t-tests between
    demographic categories, adjusted for multiple comparisons.
    """
    income_edges = once(lambda: cohorts.income_edges(areas))
    segmented = once(lambda: cohorts.segment(areas, income_edges()))
    cells = once(lambda: model_cell_moments(model_rows(segmented()), cohorts.GROUPINGS))
    pooled = once(lambda: pooled_models(metro_level_moments(cells()), ["quadratic"]))

    @once
    def run_welch_tests() -> DataFrame:
        categorized = cohorts.with_category(areas.where(cohorts.HAS_INCOME))
        return materialize(
            hypothesis.pairwise_t_tests(
                categorized, CATEGORY, DISPARITY_OUTCOMES, BY_METRO, adjust=True
            )
        )

    tables = {
        "welch_tests": run_welch_tests,
        "row_counts": lambda: summaries.row_counts(
            areas, {"n_income_valid": cohorts.HAS_INCOME}, BY_METRO
        ),
        "shares": lambda: cohorts.segment_shares(areas, income_edges()),
        "income_thresholds": lambda: cohorts.income_thresholds(income_edges()),
        "standardized_coefficients": lambda: standardized_coefficients(segmented()),
        "baseline_coefficients": lambda: regression.coef_table(
            _fit_baseline_from_cells(cells()), ["n", "r2", "adj_r2"]
        ),
        "pooled_coefficients": lambda: pooled_coefficients(pooled()),
        "interaction_test": lambda: interaction_tests(pooled()),
        "stratified_models": lambda: commute_effects(
            stratified_models(cells(), MIN_DISPARITY_STRATUM_ROWS)
        ),
    }
    write_bundle(areas.sparkSession, tables, output_dir)
    return run_welch_tests()


def _fit_baseline_from_cells(cells: CellMoments) -> LinearModel:
    return regression.ols_of_cells(
        cells, BURDEN, BASELINE_TERMS, BY_METRO, MIN_MODEL_ROWS
    )


def _unpivot_findings(
    df: DataFrame, by: Sequence[str], metric_exprs: dict[str, str]
) -> DataFrame:
    # With no grouping keys, a global aggregate still yields null metrics if no model was fitted.
    template = "{} AS {}" if by else "max({}) AS {}"
    metrics = df.selectExpr(
        *by, *(template.format(sql, name) for name, sql in metric_exprs.items())
    )
    return metrics.unpivot(list(by), list(metric_exprs), "metric", "estimate")

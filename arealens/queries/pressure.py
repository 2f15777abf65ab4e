"""Queries for the rent burden model and the affordability-commute index derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealens.functions.distributions import normal_two_sided_p_value
from arealens.operators import regression
from arealens.operators.correlation import corr_matrix
from arealens.operators.regression.reports import FIT_METRICS
from arealens.operators.segmentation import composite_index
from arealens.plans import pressure
from arealens.plans.columns import (
    BURDEN,
    BY_METRO,
    COMMUTE,
    METRO,
    MIN_MODEL_ROWS,
    ROW_ID,
)
from arealens.plans.pressure import INDEX, PREDICTION, TIER
from arealens.runtime.lookups import join_summary
from arealens.runtime.storage import new_temp_path
from arealens.runtime.tasks import run_concurrently
from arealens.sources.sinks import write_bundle
from arealens.sources.tables import read_optional_table, read_table


def pressure_index_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the index, its models and diagnostics, and return a summary by metro and tier."""
    areas = read_table(spark, data_dir, "areas")
    metros = read_optional_table(spark, data_dir, "metros")
    return pressure.run_pressure_study(
        areas, metros, output_dir or new_temp_path(spark, "pressure")
    )


def pressure_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each modelled area's index, its two components and its exact within-metro tier."""
    tiered_df = pressure.with_tiers(_load_indexed_areas(spark, data_dir))
    return tiered_df.select(
        ROW_ID, METRO, PREDICTION, "rent_pred_z", "commute_z", INDEX, TIER
    )


def observed_pressure_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the index and tier from observed rent burden, without the model's predictors."""
    areas = read_table(spark, data_dir, "areas")
    indexed_df = composite_index(areas, [BURDEN, COMMUTE], ROW_ID, BY_METRO)
    return indexed_df.selectExpr(
        ROW_ID, METRO, "index AS observed_index", f"tier AS {TIER}"
    )


def approx_pressure_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign tiers from approximate cut points computed in one scan. Ties share a tier."""
    indexed_df = _load_indexed_areas(spark, data_dir).select(ROW_ID, METRO, INDEX)
    edges = pressure.tier_edges(indexed_df, exact=False)
    return pressure.assign_tiers_from_edges(indexed_df, edges)


def top_pressure_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten areas with the highest index in each metro."""
    return pressure.top_areas(_load_indexed_areas(spark, data_dir))


def index_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the index with its inputs and transit, per metro and overall (null metro key)."""
    return corr_matrix(
        _load_indexed_areas(spark, data_dir),
        pressure.REPORT_COLUMNS,
        BY_METRO,
        overall=True,
    )


def burden_model_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the rent burden model per metro with heteroskedasticity-robust (HC3) standard errors."""
    training_df = pressure.model_rows(read_table(spark, data_dir, "areas"))
    model = regression.ols_hc3(
        training_df, BURDEN, pressure.TERMS, BY_METRO, MIN_MODEL_ROWS
    )
    coefficients = regression.coef_table(model, repeat=["n"])
    return coefficients.select(METRO, "term", "n", "coef", "std_err", "p_value")


def burden_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-metro burden and index-on-transit fit metrics, with five-fold CV errors."""
    areas = read_table(spark, data_dir, "areas")
    _, model, validate = pressure.validated_model(areas)
    validation, transit_model = run_concurrently(
        spark,
        validate,
        lambda: pressure.transit_model(pressure.indexed_areas(areas, model)),
    )
    metrics = pressure.model_metrics(model, validation, transit_model)
    return metrics.drop("rss", "f_stat", "f_pvalue", "log_likelihood")


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance inflation factors of the rent burden predictors per metro."""
    training_df = pressure.model_rows(read_table(spark, data_dir, "areas"))
    return regression.vif(training_df, pressure.PREDICTORS, BY_METRO, MIN_MODEL_ROWS)


def burden_cross_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-fold and mean errors, and return out-of-fold predictions with fold errors."""
    validation = pressure.cross_validation(read_table(spark, data_dir, "areas"))
    tables = {"folds": lambda: validation.folds, "summary": validation.summary}
    write_bundle(spark, tables, output_dir or new_temp_path(spark, "validation"))
    predictions = validation.predictions.select(ROW_ID, METRO, "fold", "prediction")
    return join_summary(predictions, validation.folds, [METRO, "fold"])


def index_transit_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the index on transit density per metro, with robust standard errors."""
    indexed_df = _load_indexed_areas(spark, data_dir)
    fits_df = regression.robust(
        indexed_df, pressure.transit_model(indexed_df)
    ).table.selectExpr(
        METRO,
        "n",
        "coef[0] AS intercept",
        "coef[1] AS slope",
        f"{FIT_METRICS['r2']} AS r2",
        "std_err[0] AS intercept_std_err",
        "std_err[1] AS slope_std_err",
    )
    return fits_df.withColumn(
        "slope_pvalue", normal_two_sided_p_value("try_divide(slope, slope_std_err)")
    )


def index_quantile_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit low, middle and high quantile regressions of the index on transit density per metro."""
    return pressure.transit_quantiles(
        _load_indexed_areas(spark, data_dir)
    ).table.selectExpr(
        METRO, "tau", "n", "coef[0] AS intercept", "coef[1] AS slope", "loss"
    )


def index_quantile_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard error and p-value of each index-on-transit quantile regression slope."""
    return pressure.quantile_slopes(_load_indexed_areas(spark, data_dir))


def _load_indexed_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return pressure.indexed_areas(read_table(spark, data_dir, "areas"))

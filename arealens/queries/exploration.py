"""Exploratory queries on distributions and correlations of rent burden, commuting and transit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealens.operators import distributions
from arealens.operators.correlation import corr_matrix, mean_abs_corr
from arealens.operators.ranking import sample_n
from arealens.operators.regression import qq_points
from arealens.operators.scaling import minmax_profile
from arealens.operators.summaries import column_summary
from arealens.plans import exploration
from arealens.plans.columns import (
    BURDEN,
    BY_METRO,
    COMMUTE,
    CORE_MEASURES,
    METRO,
    NARROW_MEASURES,
    ROW_ID,
)
from arealens.runtime.storage import new_temp_path
from arealens.sources.tables import read_table


def exploratory_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the exploratory tables; return the regression of rent burden over all metros."""
    areas = read_table(spark, data_dir, "areas")
    return exploration.run_exploratory_study(
        areas, output_dir or new_temp_path(spark, "exploration")
    )


def tradeoff_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the trade-off tables; return each metro's quadrants, split at the overall medians."""
    areas = read_table(spark, data_dir, "areas")
    return exploration.run_tradeoff_study(
        areas, output_dir or new_temp_path(spark, "tradeoff")
    )


def quadrant_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build file names, headings and captions for each metro's pressure quadrant charts."""
    areas, metros = (read_table(spark, data_dir, name) for name in ("areas", "metros"))
    return exploration.quadrant_captions(exploration.pressure_quadrants(areas), metros)


def sample_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 5,000 raw rows for profiling."""
    rows = read_table(spark, data_dir, "areas").select(
        ROW_ID, METRO, "zcta5ce", *NARROW_MEASURES
    )
    return sample_n(rows, exploration.PROFILE_SAMPLE_ROWS, ROW_ID).select(
        "draw_no", *rows.columns
    )


def sample_per_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 1,500 random rows per metro for pair plots, flagging downsampled metros."""
    return exploration.pair_plot_sample(read_table(spark, data_dir, "areas"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the core measures, per metro and overall (null key)."""
    areas = read_table(spark, data_dir, "areas")
    return corr_matrix(areas, CORE_MEASURES, BY_METRO, overall=True)


def mean_abs_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute correlation between core measures, per metro and overall."""
    return mean_abs_corr(correlation_matrix(spark, data_dir), BY_METRO)


def burden_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of rent burden across all metros with 60 equal-width bins."""
    areas = read_table(spark, data_dir, "areas")
    bins = distributions.histogram(areas, [BURDEN], exploration.BURDEN_BINS)
    return bins.select("bin", "bin_low", "bin_high", "n_values")


def burden_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rent burden statistics for chart captions, per metro and overall (null key)."""
    areas = read_table(spark, data_dir, "areas")
    return column_summary(areas, BURDEN, BY_METRO, overall=METRO)


def burden_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of rent burden for each metro."""
    areas = read_table(spark, data_dir, "areas")
    return distributions.box_stats(areas, [BURDEN], BY_METRO).drop("column_name")


def burden_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return areas whose rent burden falls outside their metro's box plot whiskers."""
    rows = read_table(spark, data_dir, "areas").select(ROW_ID, METRO, "zcta5ce", BURDEN)
    return distributions.find_outliers(rows, BURDEN, BY_METRO)


def commute_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each metro's kernel density of commute time on a common grid, for a ridge plot."""
    return distributions.kde(read_table(spark, data_dir, "areas"), COMMUTE, BY_METRO)


def measure_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate densities of each plotted measure (per metro and overall) and of model residuals."""
    areas = read_table(spark, data_dir, "areas")
    return exploration.measure_densities(areas, exploration.exploratory_model(areas))


def pair_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20x20 histogram of each metro's areas for every pair of core measures."""
    histograms = distributions.pairwise_histograms(
        read_table(spark, data_dir, "areas"), CORE_MEASURES, by=BY_METRO
    )
    return histograms.withColumnRenamed("n_rows", "n_areas")


def metro_radar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-metro means of five measures, both raw and min-max scaled across metros."""
    return minmax_profile(
        read_table(spark, data_dir, "areas"), METRO, exploration.RADAR_MEASURES
    )


def metro_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-metro simple regressions of rent burden on commute time and on transit density."""
    return exploration.trend_lines(read_table(spark, data_dir, "areas"))


def residual_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's fitted value, residual and normal Q-Q point for the exploratory model."""
    areas = read_table(spark, data_dir, "areas")
    return qq_points(areas, exploration.exploratory_model(areas), ROW_ID)

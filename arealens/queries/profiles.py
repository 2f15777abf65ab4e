"""Profiling queries for the areas table. Rows with a null ``metro_key`` aggregate all metros."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from arealens.operators import profiling, sketches
from arealens.operators.associations import rank_associations
from arealens.operators.cleaning import columns_of_type, is_complete_sql, select_by_type
from arealens.operators.reshape import roll_up, with_empty_partials
from arealens.operators.summaries import describe, row_counts
from arealens.plans import audits, equity, exploration, pressure, typology
from arealens.plans.cohorts import HAS_INCOME
from arealens.plans.columns import BURDEN, BY_METRO, CORE_MEASURES, METRO, ROW_ID
from arealens.runtime.storage import new_temp_path
from arealens.sources.tables import read_table

QUARTILE_AND_QUINTILE_LEVELS = (20, 25, 40, 50, 60, 75, 80)


def profile_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every column and write the data for pair plots and commute density plots."""
    areas, metros = (read_table(spark, data_dir, name) for name in ("areas", "metros"))
    return exploration.run_profile_study(
        areas, metros, output_dir or new_temp_path(spark, "profile")
    )


def profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full profiling report and return per-column statistics and alerts."""
    areas = read_table(spark, data_dir, "areas")
    output_path = output_dir or new_temp_path(spark, "profile-report")
    return audits.run_profile_report(areas, output_path, [ROW_ID, "district_id"])


def profile_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise rank correlations, or Cramer's V for pairs with a string column."""
    return rank_associations(
        read_table(spark, data_dir, "areas"), [ROW_ID, "district_id"]
    )


def distribution_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute an automatically binned histogram, the mean and the median for each measure."""
    areas = read_table(spark, data_dir, "areas")
    output_path = output_dir or new_temp_path(spark, "distributions")
    return audits.run_distribution_study(areas, output_path, [ROW_ID, "district_id"])


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's exact summary statistics and missing rate, per metro and overall."""
    areas = read_table(spark, data_dir, "areas")
    return describe(
        areas, select_by_type(areas, "float").columns, BY_METRO, overall=METRO
    )


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, null count and exact distinct count."""
    return profiling.column_overview(read_table(spark, data_dir, "areas"))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's approximate quartiles and quintiles, per metro and overall."""
    areas = read_table(spark, data_dir, "areas")
    measures = columns_of_type(areas, "float")
    return sketches.approx_quantiles(
        areas, measures, QUARTILE_AND_QUINTILE_LEVELS, METRO
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's approximate distinct count, per metro and overall."""
    return sketches.approx_distinct(read_table(spark, data_dir, "areas"), METRO)


def repeated_area_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per group of duplicate records in the areas table."""
    return profiling.repeated_rows(
        read_table(spark, data_dir, "areas"), ROW_ID
    ).selectExpr(
        "first_id AS first_row_id",
        "last_id AS last_row_id",
        "n_copies",
        METRO,
        "district_id",
        "zcta5ce",
    )


def study_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass each study's filters per metro. Metros with no rows get zeros."""
    areas, metros = (read_table(spark, data_dir, name) for name in ("areas", "metros"))
    filters = {
        "n_any_measure": is_complete_sql(areas, CORE_MEASURES, how="all"),
        "n_income_valid": HAS_INCOME,
        "n_baseline": f"{HAS_INCOME} AND {is_complete_sql(areas, [BURDEN, *equity.LINEAR_TERMS])}",
        "n_index": is_complete_sql(areas, [BURDEN, *pressure.PREDICTORS]),
        "n_cluster": is_complete_sql(areas, typology.FEATURES),
    }
    counts = row_counts(areas, filters, BY_METRO)
    all_metro_counts = counts.unionByName(
        metros.select(METRO), allowMissingColumns=True
    )
    totals = (
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in ("n_rows", *filters)
    )
    return roll_up(
        with_empty_partials(all_metro_counts, 1, "0L AS n_rows"),
        BY_METRO,
        METRO,
        *totals,
    )

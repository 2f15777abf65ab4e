"""Missing-data queries. Values equal to ``?`` are also treated as missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealens.operators import missingness
from arealens.operators.cleaning import nullify_sentinels
from arealens.plans.audits import run_missing_study
from arealens.runtime.storage import new_temp_path
from arealens.sources.tables import read_table

RESPONSE_ID = "response_id"


def missing_data_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pre- and post-imputation audits and return the imputed household survey."""
    output_path = output_dir or new_temp_path(spark, "missing-data")
    return run_missing_study(
        _read_household_survey(spark, data_dir), output_path, [RESPONSE_ID]
    )


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the household survey columns with missing values, most incomplete first."""
    return missingness.missing_summary(
        nullify_sentinels(_read_household_survey(spark, data_dir))
    )


def missing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heatmap data with an indicator (1 if missing) per household and question."""
    return missingness.missing_matrix(
        nullify_sentinels(_read_household_survey(spark, data_dir)), [RESPONSE_ID]
    )


def missing_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing rates in 100 response ID bins, for a heatmap that scales to any row count."""
    return missingness.missing_bands(
        nullify_sentinels(_read_household_survey(spark, data_dir)), RESPONSE_ID
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the categorical answers of the households that skipped each question."""
    return missingness.missing_patterns(
        nullify_sentinels(_read_household_survey(spark, data_dir))
    )


def missing_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise missingness correlations between columns of the areas table."""
    return missingness.missing_corr(
        nullify_sentinels(read_table(spark, data_dir, "areas"))
    )


def _read_household_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "household_survey")

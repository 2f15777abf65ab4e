"""Missing-value, distribution, association and profiling studies for any table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arealens.operators.associations import rank_associations
from arealens.operators.cleaning import columns_of_type, nullify_sentinels
from arealens.operators.distributions import box_stats, histogram
from arealens.operators.missingness import (
    impute,
    missing_corr,
    missing_matrix,
    missing_patterns,
    missing_summary,
)
from arealens.operators.profile_report import profile
from arealens.operators.profiling import describe_all
from arealens.operators.summaries import quartiles
from arealens.runtime.lookups import materialize
from arealens.runtime.tasks import once
from arealens.sources.sinks import write_bundle


def run_missing_study(
    df: DataFrame,
    output_dir: str,
    id_cols: Sequence[str] = (),
    pattern_cols: Sequence[str] | None = None,
    text_fill: str = "Unknown",
) -> DataFrame:
    """Replace ``?`` sentinels with null and write missing-value reports before and after
    imputation. Returns the imputed DataFrame.
    """
    cleaned_df = nullify_sentinels(df)
    get_imputed = once(lambda: impute(cleaned_df, text_fill, id_cols))
    tables = {
        "missing_before": lambda: missing_summary(cleaned_df, only_missing=False),
        "patterns": lambda: missing_patterns(cleaned_df, pattern_cols),
        "indicators": lambda: missing_matrix(cleaned_df, id_cols),
        "indicator_correlations": lambda: missing_corr(cleaned_df),
        "filled": get_imputed,
        "missing_after": lambda: missing_summary(get_imputed(), only_missing=False),
    }
    write_bundle(df.sparkSession, tables, output_dir)
    return get_imputed()


def run_distribution_study(
    df: DataFrame, output_dir: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Write histograms and box plot statistics for numeric columns not in ``id_cols``, and a
    profile of all columns. Returns the histograms.
    """
    numeric_cols = columns_of_type(df, "number", exclude=id_cols)
    quartiles_df = materialize(quartiles(df, numeric_cols))
    get_histograms = once(
        lambda: materialize(histogram(df, numeric_cols, known=quartiles_df))
    )
    tables = {
        "histograms": get_histograms,
        "boxes": lambda: box_stats(df, numeric_cols, known=quartiles_df),
        "profile": lambda: describe_all(df, numeric_cols, known=quartiles_df),
    }
    write_bundle(df.sparkSession, tables, output_dir)
    return get_histograms()


def run_association_study(
    df: DataFrame, output_dir: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Write and return the pairwise association strengths of columns not in ``id_cols``."""
    associations = materialize(rank_associations(df, id_cols))
    write_bundle(
        df.sparkSession, {"associations.csv": lambda: associations}, output_dir
    )
    return associations


def run_profile_report(
    df: DataFrame, output_dir: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Write a full profiling report and return each variable with its alerts."""
    tables = profile(df, id_cols)
    write_bundle(df.sparkSession, tables, output_dir)
    alerts_expr = expr("array_join(sort_array(collect_set(alert)), ', ') AS alerts")
    alerts = tables["alerts"]().groupBy("column_name").agg(alerts_expr)
    return tables["variables"]().join(alerts, "column_name", "left")

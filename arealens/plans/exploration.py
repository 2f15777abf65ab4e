"""Exploratory analysis of area data: profiles, trends and the rent versus commute trade-off."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr

from arealens.functions.labels import abbreviate, format_percent, slugify, title_case
from arealens.functions.numeric import finite_sql
from arealens.operators.cleaning import (
    clean,
    complete_cases,
    nullify_non_finite,
    existing_columns,
    select_existing,
)
from arealens.operators.correlation import corr_matrix, mean_abs_corr
from arealens.operators.distributions import (
    box_stats,
    column_densities,
    histogram,
    kde,
    pairwise_histograms,
)
from arealens.operators.missingness import (
    missing_count_aggs,
    missing_matrix,
    summarize_missing_counts,
)
from arealens.operators.profile_report import profile
from arealens.operators.profiling import column_diagnostics, describe_all
from arealens.operators.ranking import sample_n
from arealens.operators.regression import (
    LinearModel,
    coef_table,
    fit_metrics,
    ols,
    predict,
    qq_points,
    residual_tests,
    simple_regression,
)
from arealens.operators.scaling import minmax_profile
from arealens.operators.segmentation import quadrant_shares
from arealens.operators.summaries import MOMENTS, column_summary, quartiles
from arealens.plans.columns import (
    BURDEN,
    BY_METRO,
    COMMUTE,
    CORE_MEASURES,
    MEASURES,
    METRO,
    MIN_LINE_ROWS,
    MIN_MODEL_ROWS,
    NARROW_MEASURES,
    RACE_SHARES,
    ROW_ID,
    SEGMENT_SPEC,
    TRANSIT,
)
from arealens.plans.ingestion import with_metro_names
from arealens.runtime.lookups import materialize
from arealens.runtime.tasks import run_concurrently, once
from arealens.sources.sinks import Tables, write_bundle

PROFILE_SAMPLE_ROWS = 5_000
PAIR_PLOT_ROWS = 1_500
BURDEN_BINS = 60
RESIDUAL_BINS = 40

PRESSURE_QUADRANTS = (
    "high_pressure",
    "rent_burdened",
    "commute_burdened",
    "affordable",
)
RADAR_MEASURES = (BURDEN, COMMUTE, "long45_share", TRANSIT, "zori")
TRADEOFF_MEASURES = (BURDEN, COMMUTE, "long45_share", "long60_share", "zori", TRANSIT)
PAIR_PLOT_MEASURES = (*CORE_MEASURES, "pct_rent_burden_30", "pct_rent_burden_50")
EXPLORATORY_TERMS = (COMMUTE, TRANSIT, "zori")

_SUMMARY_COLUMNS = (
    "column_name n missing_pct mean std min_value q25 q50 q75 max_value".split()
)
_BOX_COLUMNS = (
    "column_name n mean q25 q50 q75 whisker_low whisker_high n_outliers".split()
)


def pair_plot_sample(areas: DataFrame) -> DataFrame:
    """Sample up to ``PAIR_PLOT_ROWS`` rows per metro from those with at least one core measure."""
    measures = existing_columns(areas, NARROW_MEASURES)
    df = select_existing(areas, [METRO, ROW_ID, *NARROW_MEASURES])
    candidates = complete_cases(df, measures, how="all")
    sample = sample_n(candidates, PAIR_PLOT_ROWS, ROW_ID, BY_METRO)
    return nullify_non_finite(sample).select(
        METRO, "draw_no", "sampled", ROW_ID, *measures
    )


def trend_lines(
    areas: DataFrame, predictors: Sequence[str] = (COMMUTE, TRANSIT)
) -> DataFrame:
    """Fit a simple linear regression of rent burden on each predictor, per metro."""
    return simple_regression(areas, BURDEN, predictors, BY_METRO, MIN_LINE_ROWS)


def pressure_quadrants(
    areas: DataFrame,
    by: Sequence[str] = BY_METRO,
    median_by: Sequence[str] = (),
    medians: DataFrame | None = None,
) -> DataFrame:
    """The share of areas with a high rent burden, a long commute, both or neither."""
    shares = quadrant_shares(
        areas, COMMUTE, BURDEN, by, median_by, PRESSURE_QUADRANTS, medians
    )
    return shares.withColumnsRenamed(
        {"n_rows": "n_areas", "x_median": "commute_median", "y_median": "rent_median"}
    )


def quadrant_captions(quadrants: DataFrame, metros: DataFrame | None) -> DataFrame:
    """Build the file name, headings and captions for each metro's quadrant chart."""
    return with_metro_names(quadrants, metros).select(
        METRO,
        "quadrant",
        slugify("metro_name").alias("chart_name"),
        title_case("quadrant").alias("heading"),
        concat_ws(": ", abbreviate("metro_name"), format_percent("pct")).alias(
            "caption"
        ),
    )


def exploratory_model(areas: DataFrame) -> LinearModel:
    """Regress rent burden on commute time, transit and rent level (where present) across metros.

    If the burden or commute column is missing, no rows are usable and no model is fitted.
    """
    missing_cols = [col for col in (BURDEN, COMMUTE) if col not in areas.columns]
    df = areas.selectExpr("*", *(f"double(NULL) AS {col}" for col in missing_cols))
    return ols(
        df, BURDEN, existing_columns(df, EXPLORATORY_TERMS), min_n=MIN_MODEL_ROWS
    )


def measure_densities(areas: DataFrame, model: LinearModel | None = None) -> DataFrame:
    """Estimate densities of the plotted measures (per metro and overall) and the model residuals.

    Per-metro curves are used in pair plots and extend past the data range. Overall curves have a
    null metro and are overlaid on histograms, so they are limited to the data range.
    """
    value_cols = existing_columns(areas, PAIR_PLOT_MEASURES)
    df = areas
    if model and {BURDEN, COMMUTE} <= set(value_cols):
        df = predict(df, model.where("rss > 0"), "left")
        value_cols.append("residual")
    margin_sql = f"IF({METRO} IS NULL, 0, 3)"
    densities = column_densities(
        df, value_cols, BY_METRO, margin=margin_sql, overall=METRO
    )
    return densities.where(f"{METRO} IS NULL OR column_name != 'residual'")


def run_exploratory_study(areas: DataFrame, output_dir: str) -> DataFrame:
    """Write the combined table, a sample profile, distributions, slopes, correlations and model
    diagnostics, and return the exploratory model's coefficients.

    Analyses with missing input columns are skipped, and their output from earlier runs is cleared.
    """
    spark = areas.sparkSession
    areas = clean(areas, SEGMENT_SPEC)
    model = once(lambda: exploratory_model(areas))
    tables = {
        "combined.csv": lambda: nullify_non_finite(areas),
        "diagnostics.csv": lambda: column_diagnostics(areas),
    }
    measures = existing_columns(areas, CORE_MEASURES)
    correlations = once(lambda: materialize(corr_matrix(areas, measures)))
    measure_tables = {
        "correlations": correlations,
        "mean_abs_correlation": lambda: mean_abs_corr(correlations()),
        "pair_plots": lambda: pairwise_histograms(areas, measures, by=BY_METRO),
        "densities": lambda: measure_densities(areas, model()),
    }
    burden_tables = {
        "burden_summary": lambda: column_summary(
            areas, BURDEN, BY_METRO, overall=METRO
        ),
        "burden_histogram": lambda: histogram(areas, [BURDEN], BURDEN_BINS),
        "burden_boxes": lambda: box_stats(areas, [BURDEN], BY_METRO),
    }
    model_tables = {"commute_slopes.csv": lambda: trend_lines(areas, [COMMUTE])}
    tables |= _optional_tables(bool(measures), measure_tables) | _optional_tables(
        BURDEN in measures, burden_tables
    )
    tables |= _optional_tables(
        {BURDEN, COMMUTE} <= set(measures),
        model_tables | _build_model_diagnostics(areas, model),
    )
    run_concurrently(
        spark,
        lambda: _write_sample_profile(areas, f"{output_dir}/sample_profile"),
        lambda: write_bundle(spark, tables, output_dir),
    )
    return coef_table(model(), repeat=["n", "r2", "adj_r2", "f_stat", "f_pvalue"])


def run_profile_study(
    areas: DataFrame, metros: DataFrame | None, output_dir: str
) -> DataFrame:
    """Write a profile of the combined table and the data for its pair plots, race scatter plots
    and commute densities. Return summary statistics for every column.
    """
    cleaned = clean(with_metro_names(areas, metros), SEGMENT_SPEC).drop(
        ROW_ID, "district_id"
    )
    measures = existing_columns(cleaned, MEASURES)
    race_cols = existing_columns(cleaned, list(RACE_SHARES.values()))
    column_stats = once(lambda: materialize(describe_all(cleaned).drop("data_type")))
    tables = {
        "columns": column_stats,
        "missing_rates": lambda: column_stats().select("column_name", "missing_rate"),
        "histograms": lambda: histogram(cleaned, measures, BURDEN_BINS),
        "correlations": lambda: corr_matrix(cleaned, measures),
        "pair_plots": lambda: pairwise_histograms(
            cleaned, existing_columns(cleaned, PAIR_PLOT_MEASURES), by=BY_METRO
        ),
        "densities": lambda: measure_densities(cleaned),
    }
    race_tables = {
        "burden_by_race": lambda: pairwise_histograms(
            cleaned, race_cols, BURDEN_BINS, against=BURDEN
        )
    }
    commute_tables = {"commute_density": lambda: kde(cleaned, COMMUTE, BY_METRO)}
    tables |= _optional_tables(bool(race_cols) and BURDEN in measures, race_tables)
    tables |= _optional_tables(COMMUTE in measures, commute_tables)
    write_bundle(areas.sparkSession, tables, output_dir)
    return column_stats()


def run_tradeoff_study(areas: DataFrame, output_dir: str) -> DataFrame:
    """Ask whether long commutes buy lower rents; return each metro's pressure quadrants.

    One search for quartiles serves the summary, the boxes and the quadrants, and one aggregate the
    row counts, the gaps and the radar.
    """
    measures = existing_columns(areas, NARROW_MEASURES)
    radar_measures = existing_columns(areas, RADAR_MEASURES)
    # Unpivot every measure with a null metro for overall statistics, plus rent burden per metro.
    stack_args = [f"string(NULL), '{name}', double({name})" for name in measures]
    stack_args.append(f"{METRO}, '{BURDEN}', double({BURDEN})")
    keys = [METRO, "measure"]
    unpivoted = areas.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)})"
    ).toDF(*keys, "x")
    measure_quartiles = once(lambda: materialize(quartiles(unpivoted, ["x"], keys)))
    mean_aggs = [expr(f"avg({finite_sql(name)}) AS {name}") for name in radar_measures]
    metro_stats = once(
        lambda: materialize(
            areas.groupBy(METRO).agg(*missing_count_aggs(areas), *mean_aggs)
        )
    )

    @once
    def get_box_stats() -> DataFrame:
        stats = box_stats(
            unpivoted, ["x"], keys, measure_quartiles(), list(MOMENTS)
        ).drop("column_name")
        return materialize(stats.withColumnRenamed("measure", "column_name"))

    @once
    def get_quadrants() -> DataFrame:
        median_exprs = (
            f"max(q50) FILTER (WHERE measure = '{name}')" for name in (COMMUTE, BURDEN)
        )
        medians = (
            measure_quartiles().where(f"{METRO} IS NULL").selectExpr(*median_exprs)
        )
        return materialize(pressure_quadrants(areas, medians=medians))

    tables = {
        "quadrants": get_quadrants,
        "row_counts": lambda: metro_stats().select(METRO, "n_rows"),
        "summary": lambda: get_box_stats()
        .where(f"{METRO} IS NULL")
        .select(*_SUMMARY_COLUMNS),
        "missing": lambda: summarize_missing_counts(metro_stats(), areas.columns).where(
            "n_missing > 0"
        ),
        "correlations": lambda: corr_matrix(
            areas, existing_columns(areas, TRADEOFF_MEASURES)
        ),
        "burden_boxes": lambda: get_box_stats()
        .where(f"{METRO} IS NOT NULL")
        .select(METRO, *_BOX_COLUMNS),
        "trend_lines": lambda: trend_lines(
            areas, existing_columns(areas, [COMMUTE, TRANSIT])
        ),
        "radar": lambda: minmax_profile(metro_stats(), METRO, radar_measures),
    }
    write_bundle(areas.sparkSession, tables, output_dir)
    return get_quadrants()


def _optional_tables(enabled: bool, tables: Tables) -> Tables:
    return tables if enabled else dict.fromkeys(tables)


def _write_sample_profile(areas: DataFrame, output_dir: str) -> None:
    sample = materialize(
        sample_n(areas, PROFILE_SAMPLE_ROWS, ROW_ID).drop("draw_no", "sampled")
    )
    tables = profile(sample, [ROW_ID, "district_id"], minimal=True)
    tables["missing_indicators"] = lambda: missing_matrix(sample, [ROW_ID])
    write_bundle(areas.sparkSession, tables, output_dir)


def _build_model_diagnostics(
    areas: DataFrame, get_model: Callable[[], LinearModel]
) -> Tables:
    residuals = once(lambda: qq_points(areas, get_model(), ROW_ID))
    return {
        "model_coefficients": lambda: coef_table(get_model()),
        "model_fit": lambda: fit_metrics(get_model()),
        "residual_tests": lambda: residual_tests(areas, get_model(), ROW_ID),
        "residuals_and_qq_points": residuals,
        "residual_histogram": lambda: histogram(
            residuals(), ["residual"], RESIDUAL_BINS
        ),
    }

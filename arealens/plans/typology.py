"""Neighbourhood typology: per-metro k-means clusters and their effect on rent burden model fit."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from arealens.operators import clustering, regression
from arealens.operators.cleaning import clean, complete_cases, select_existing
from arealens.operators.clustering import KMeansModel, Trait
from arealens.operators.regression import Design, Factor, LinearModel
from arealens.operators.scaling import zscore
from arealens.plans import geography
from arealens.plans.columns import (
    BURDEN,
    BY_METRO,
    COMMUTE,
    COMMUTE_SQUARED,
    INCOME,
    INCOME_SEGMENTS,
    METRO,
    MIN_MODEL_ROWS,
    RACE_SHARES,
    ROW_ID,
    SEGMENT_SPEC,
    TRANSIT,
)
from arealens.plans.equity import BASELINE_TERMS
from arealens.runtime.lookups import join_summary, materialize
from arealens.runtime.storage import stage
from arealens.runtime.tasks import run_concurrently, once
from arealens.sources.sinks import publishing, write_bundle

FEATURES = (BURDEN, COMMUTE, TRANSIT, "pct_car", INCOME)
ZSCORE_COLUMNS = tuple(f"{feature}_std" for feature in FEATURES)
SHARE_COLUMNS = tuple(RACE_SHARES.values())

# Columns of the clustered areas that the regression models require.
_LABELLED_COLUMNS = (
    ROW_ID,
    METRO,
    *FEATURES,
    *SHARE_COLUMNS,
    "total_pop",
    "k",
    "cluster_id",
)

CANDIDATE_KS = range(2, 9)
DEFAULT_K = 4

# Labels for high and low feature values, used in cluster descriptions.
TRAITS = (
    Trait(BURDEN, "high rent burden", "low rent burden"),
    Trait(COMMUTE, "long commutes", "short commutes"),
    Trait(TRANSIT, "high transit access", "low transit access"),
    Trait(INCOME, "higher income", "lower income"),
)

_CLUSTER_FACTOR = Factor(
    "cluster_id", "cluster", {"commute": COMMUTE}, levels_col="cluster_ids"
)
_SEGMENT_FACTOR = Factor(
    "income_segment", "segment", {"commute": COMMUTE}, order=INCOME_SEGMENTS
)
CANDIDATE_DESIGNS = {
    "baseline": Design(BASELINE_TERMS),
    "cluster_interaction": Design(BASELINE_TERMS, (_CLUSTER_FACTOR,)),
    "race_interaction": Design((*BASELINE_TERMS, *SHARE_COLUMNS), (_CLUSTER_FACTOR,)),
}


def standardize(areas: DataFrame) -> DataFrame:
    """Add feature z-scores to all areas, using statistics from each metro's complete cases.

    Suppressed income values are used as is. Filter ``areas`` first to exclude them.
    """
    return zscore(areas, FEATURES, BY_METRO, over=complete_cases(areas, FEATURES))


def fit_clusters(scaled_df: DataFrame, metros: DataFrame | None) -> KMeansModel:
    """Fit k-means for each metro using its configured number of clusters."""
    return clustering.kmeans(
        scaled_df, ZSCORE_COLUMNS, DEFAULT_K, BY_METRO, _get_configured_ks(metros)
    )


def clustered_areas(
    areas: DataFrame, metros: DataFrame | None, how: str = "inner"
) -> DataFrame:
    """Assign a ``cluster_id`` to each area; ``how="left"`` keeps unassigned areas."""
    scaled_df = standardize(areas)
    return clustering.assign_clusters(scaled_df, fit_clusters(scaled_df, metros), how)


def fit_k_sweep(scaled_df: DataFrame) -> KMeansModel:
    """Fit k-means for each metro and every candidate k."""
    return clustering.kmeans(scaled_df, ZSCORE_COLUMNS, CANDIDATE_KS, BY_METRO)


def score_k_sweep(scaled_df: DataFrame, sweep: KMeansModel) -> DataFrame:
    """Compute elbow and silhouette metrics for each k less than the number of distinct points."""
    keys = [METRO, "k"]
    sweep = replace(
        sweep, table=sweep.table.where("n_distinct IS NULL OR n_distinct > k")
    )
    clustered_df = clustering.assign_clusters(scaled_df, sweep)
    silhouette_df = clustering.silhouette(
        clustered_df, ZSCORE_COLUMNS, "cluster_id", keys, sweep.widths
    )
    elbow_df = clustering.elbow(sweep)
    return join_summary(silhouette_df.drop("n"), elbow_df, keys).select(
        *elbow_df.columns, "silhouette"
    )


def get_cluster_centers(model: KMeansModel) -> DataFrame:
    """Return each cluster's centroid, in standard deviations from the metro mean."""
    centroids = clustering.cluster_centers(model, FEATURES)
    return centroids.drop("k").withColumnRenamed("n_rows", "n_areas")


def summarize_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's size, means in raw units and text description."""
    summary = clustering.describe_clusters(
        clustered_df, FEATURES, TRAITS, RACE_SHARES, BY_METRO
    )
    return summary.withColumnRenamed("n_rows", "n_areas")


def race_lines(areas: DataFrame) -> DataFrame:
    """Regress rent burden on each race share per metro, using rows with all clustering features."""
    fits = regression.simple_regression(
        complete_cases(areas, FEATURES), BURDEN, SHARE_COLUMNS, BY_METRO
    )
    return fits.selectExpr(
        METRO, "predictor AS share_name", "n", "slope", "intercept", "r2"
    )


def fit_candidate_models(clustered_df: DataFrame) -> LinearModel:
    """Fit the ``CANDIDATE_DESIGNS`` rent burden models for each metro, all on the same rows."""
    rows = regression.design_terms(clustered_df, COMMUTE_SQUARED).selectExpr(
        "*", "sequence(0, k - 1) AS cluster_ids"
    )
    return regression.model_ladder(
        rows, BURDEN, CANDIDATE_DESIGNS, BY_METRO, MIN_MODEL_ROWS
    )


def compare_model_fits(models: LinearModel) -> DataFrame:
    """Return fit metrics for each model from :func:`fit_candidate_models`, with baseline ``r2``."""
    metrics = regression.fit_metrics(models).select(
        METRO, "model", "n", "design_rank", "r2", "adj_r2", "aic"
    )
    baseline = metrics.where("model = 'baseline'").selectExpr(
        METRO, "r2 AS baseline_r2"
    )
    return join_summary(metrics, baseline, BY_METRO)


def aligned_coefficients(models: LinearModel) -> DataFrame:
    """Align the coefficients of the full (``race_interaction``) model by term across metros."""
    return regression.align_models(models.where("model = 'race_interaction'")).drop(
        "model"
    )


def segment_model(areas: DataFrame) -> LinearModel:
    """Fit the baseline model with an intercept and commute slope per source income segment."""
    rows = regression.design_terms(clean(areas, SEGMENT_SPEC), COMMUTE_SQUARED)
    design = Design(BASELINE_TERMS, (_SEGMENT_FACTOR,))
    return regression.ols(rows, BURDEN, design, BY_METRO, MIN_MODEL_ROWS)


def segment_separation(areas: DataFrame) -> DataFrame:
    """Compute silhouette scores for the source income segments as a benchmark for the clusters."""
    points = clean(standardize(areas), SEGMENT_SPEC)
    return clustering.silhouette(points, ZSCORE_COLUMNS, "income_segment", BY_METRO)


def run_residual_checks(
    areas: DataFrame, metros: DataFrame | None, output_dir: str
) -> DataFrame:
    """Publish cluster labels and candidate model coefficients; return residual diagnostics."""
    clustered_df = stage(
        select_existing(clustered_areas(areas, metros), _LABELLED_COLUMNS)
    )
    models = fit_candidate_models(clustered_df)
    tables = {
        "labels": lambda: clustered_df.select(ROW_ID, METRO, "cluster_id"),
        "model_coefficients": lambda: regression.coef_table(models),
    }
    write_bundle(areas.sparkSession, tables, output_dir)
    rows = regression.design_terms(clustered_df, COMMUTE_SQUARED)
    return regression.residual_tests(rows, models, ROW_ID)


def run_typology_study(
    areas: DataFrame, metros: DataFrame | None, boundaries: DataFrame, output_dir: str
) -> DataFrame:
    """Cluster each metro's areas, publish maps and model results, and return cluster summaries.

    The final model is selected from the k sweep to avoid refitting. Scaling and cluster assignment
    are cheaper to recompute than to persist, so both are repeated on each scan of ``areas``.
    """
    spark = areas.sparkSession
    scaled_df = standardize(areas)
    sweep = fit_k_sweep(scaled_df)
    model = _select_configured_models(sweep, metros)
    get_clustered_df = once(lambda: clustering.assign_clusters(scaled_df, model))
    get_candidate_models = once(lambda: fit_candidate_models(get_clustered_df()))

    @once
    def get_profiles() -> tuple[DataFrame, DataFrame]:
        summary, box_stats = clustering.profile_clusters(
            get_clustered_df(), FEATURES, TRAITS, RACE_SHARES, BY_METRO
        )
        return materialize(summary.withColumnRenamed("n_rows", "n_areas")), box_stats

    def write_maps() -> None:
        clustered_df = clustering.assign_clusters(scaled_df, model, "left")
        geography.write_cluster_maps(run, areas, clustered_df, boundaries)

    tables = {
        "sweep": lambda: score_k_sweep(scaled_df, sweep),
        "types": lambda: get_profiles()[0],
        "race_boxes": lambda: get_profiles()[1],
        "labels": lambda: get_clustered_df().select(
            ROW_ID, METRO, "cluster_id", "distance"
        ),
        "centers": lambda: get_cluster_centers(model),
        "race_lines": lambda: race_lines(areas),
        "model_fit": lambda: compare_model_fits(get_candidate_models()),
        "model_coefficients": lambda: regression.coef_table(get_candidate_models()),
        "aligned_coefficients": lambda: aligned_coefficients(get_candidate_models()),
    }
    with publishing(spark, output_dir) as run:
        run_concurrently(spark, lambda: run.write(tables), write_maps)
    return get_profiles()[0]


def _get_configured_ks(metros: DataFrame | None) -> DataFrame | None:
    if metros is None:
        return None
    valid_df = metros.where(col("k_chosen").isin(list(CANDIDATE_KS)))
    return valid_df.selectExpr(METRO, "k_chosen AS k")


def _select_configured_models(
    sweep: KMeansModel, metros: DataFrame | None
) -> KMeansModel:
    if metros is None:
        return replace(sweep, table=sweep.table.where(f"k = {DEFAULT_K}"))
    joined_df = join_summary(
        sweep.table, _get_configured_ks(metros).toDF(METRO, "wanted"), BY_METRO, "left"
    )
    selected_df = joined_df.where(f"k = coalesce(wanted, {DEFAULT_K})").drop("wanted")
    return replace(sweep, table=materialize(selected_df))

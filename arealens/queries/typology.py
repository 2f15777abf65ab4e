"""Neighbourhood clustering and map layer queries. Cluster IDs are unique only within a metro."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealens.operators.clustering import cluster_composition
from arealens.operators.regression import align_models
from arealens.plans import geography, typology
from arealens.plans.columns import BY_METRO, METRO, ROW_ID
from arealens.runtime.storage import new_temp_path
from arealens.runtime.tasks import run_concurrently
from arealens.sources.sinks import write_parquet
from arealens.sources.tables import read_table


def typology_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clusters, maps and models, and return each cluster's means and description."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("areas", "metros", "area_boundaries")
    ]
    return typology.run_typology_study(
        *tables, output_dir or new_temp_path(spark, "typology")
    )


def metro_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's cluster and its distance to the centroid in standard deviations."""
    return _load_classified_areas(spark, data_dir).select(
        ROW_ID, METRO, "cluster_id", "distance"
    )


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster centroids as within-metro z-scores."""
    areas, metros = (read_table(spark, data_dir, name) for name in ("areas", "metros"))
    return typology.get_cluster_centers(
        typology.fit_clusters(typology.standardize(areas), metros)
    )


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return centroids, elbow metrics and silhouette scores per metro for k from 2 to 8."""
    standardized_df = typology.standardize(read_table(spark, data_dir, "areas"))
    return typology.score_k_sweep(
        standardized_df, typology.fit_k_sweep(standardized_df)
    )


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-metro silhouette scores for the income segments in the source data."""
    return typology.segment_separation(read_table(spark, data_dir, "areas"))


def cluster_race_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for each population share by cluster."""
    return cluster_composition(
        _load_classified_areas(spark, data_dir), typology.SHARE_COLUMNS, BY_METRO
    )


def race_burden_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress rent burden on each racial group's population share per metro."""
    return typology.race_lines(read_table(spark, data_dir, "areas"))


def cluster_model_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nested models that add clusters, then population shares, to each baseline model."""
    return typology.compare_model_fits(
        typology.fit_candidate_models(_load_classified_areas(spark, data_dir))
    )


def cluster_residual_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test the residuals of each metro's three nested models; write clusters and coefficients."""
    areas, metros = (read_table(spark, data_dir, name) for name in ("areas", "metros"))
    return typology.run_residual_checks(
        areas, metros, output_dir or new_temp_path(spark, "residuals")
    )


def cluster_coefficient_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of each metro's most complex model, aligned by term."""
    return typology.aligned_coefficients(
        typology.fit_candidate_models(_load_classified_areas(spark, data_dir))
    )


def segment_interaction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an intercept and commute slope per source income segment, aligned across metros."""
    model = typology.segment_model(read_table(spark, data_dir, "areas"))
    return align_models(model, repeat=["n", "baselines[0] AS baseline_segment"]).drop(
        "in_model"
    )


def burden_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return boundaries with rent burden and commute time, scaled per metro for a choropleth."""
    tables = [
        read_table(spark, data_dir, name) for name in ("areas", "area_boundaries")
    ]
    return geography.burden_layer(*tables)


def boundary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join keys that violate the one-to-one mapping between areas and boundaries."""
    tables = [
        read_table(spark, data_dir, name) for name in ("areas", "area_boundaries")
    ]
    return geography.audit_join_keys(*tables)


def cluster_map_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Join clusters to boundaries. Report and drop duplicate keys, or raise if ``strict``."""
    areas, boundaries = (
        read_table(spark, data_dir, name) for name in ("areas", "area_boundaries")
    )
    report_path = f"{output_dir or new_temp_path(spark, 'cluster-map')}/repeated_keys"
    clustered_df, _ = run_concurrently(
        spark,
        lambda: typology.clustered_areas(
            areas, read_table(spark, data_dir, "metros"), how="left"
        ),
        lambda: write_parquet(geography.repeated_keys(areas, boundaries), report_path),
    )
    return geography.cluster_layer(clustered_df, boundaries, strict)


def _load_classified_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    areas, metros = (read_table(spark, data_dir, name) for name in ("areas", "metros"))
    return typology.clustered_areas(areas, metros)

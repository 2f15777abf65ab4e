"""Join area measures to boundary geometries to build map layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from arealens.functions.numeric import finite
from arealens.functions.parsing import normalize_code
from arealens.operators.cleaning import existing_columns, select_existing
from arealens.operators.joins import join_one_to_one, key_counts
from arealens.operators.maps import profile_join_keys, map_layer, get_duplicate_keys
from arealens.plans.columns import AREA_KEY, BURDEN, BY_METRO, COMMUTE, METRO, ROW_ID
from arealens.runtime.lookups import SLOT, anti_join_keys
from arealens.sources.bucketed import write_bucketed
from arealens.sources.sinks import Run

MAP_SCALES = {BURDEN: "rent_scaled", COMMUTE: "commute_scaled"}

_CLUSTERED_FLAG_SQL = "cluster_id IS NOT NULL AS clustered"
_CLUSTER_LAYER_COLUMNS = (
    *AREA_KEY,
    ROW_ID,
    METRO,
    "geometry_wkb",
    _CLUSTERED_FLAG_SQL,
    "cluster_id",
)


def with_area_code(df: DataFrame) -> DataFrame:
    """Add ``code``, the area code normalized to five digits, if a raw code column is present."""
    raw_code_cols = existing_columns(df, ["zcta5ce", "zcta5ce20"])
    return (
        df.withColumn("code", normalize_code(*raw_code_cols)) if raw_code_cols else df
    )


def write_bucketed_boundaries(
    boundaries: DataFrame, path: str, buckets: int | None = None
) -> DataFrame:
    """Write boundaries bucketed by area key so that map joins avoid shuffling geometry."""
    return write_bucketed(
        with_area_code(boundaries).drop("zcta5ce20"), path, AREA_KEY, buckets
    )


def audit_join_keys(areas: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return join keys without a one-to-one area and boundary match, with their ``problem``."""
    problem_sql = """CASE
        WHEN code IS NULL THEN 'no_code'
        WHEN n_left > 1 OR n_right > 1 THEN 'repeated'
        WHEN n_right = 0 THEN 'no_boundary'
        WHEN n_left = 0 THEN 'no_area'
    END AS problem"""
    return (
        key_counts(with_area_code(areas), with_area_code(boundaries), AREA_KEY)
        .selectExpr(
            *AREA_KEY, "n_left AS n_areas", "n_right AS n_boundaries", problem_sql
        )
        .where("problem IS NOT NULL")
    )


def burden_layer(
    areas: DataFrame,
    boundaries: DataFrame,
    carried: Sequence[str] = (ROW_ID,),
    census: DataFrame | None = None,
) -> DataFrame:
    """Join boundaries to rent burden and commute time, each scaled from 0 to 1 per metro."""
    area_measures = with_area_code(areas).select(
        *carried, METRO, *AREA_KEY, *map(finite, MAP_SCALES)
    )
    id_cols = existing_columns(boundaries, ["boundary_id", "layer_id", "record_no"])
    geometries = select_existing(
        with_area_code(boundaries), [*id_cols, *AREA_KEY, SLOT, "geometry_wkb"]
    )
    return map_layer(
        geometries, area_measures, AREA_KEY, MAP_SCALES, BY_METRO, census
    ).select(
        *carried,
        *id_cols,
        METRO,
        *AREA_KEY,
        "geometry_wkb",
        *MAP_SCALES,
        *MAP_SCALES.values(),
    )


def cluster_layer(
    labelled: DataFrame, boundaries: DataFrame, strict: bool = False
) -> DataFrame:
    """Join each boundary one-to-one to its area's ``cluster_id``, which may be null.

    Join keys duplicated on either side are excluded, or raise an error if ``strict`` is set.
    """
    assignments = with_area_code(labelled).select(
        *AREA_KEY, ROW_ID, METRO, "cluster_id"
    )
    geometries = select_existing(
        with_area_code(boundaries), [*AREA_KEY, SLOT, "geometry_wkb"]
    )
    return join_one_to_one(
        geometries, assignments, AREA_KEY, "inner", strict
    ).selectExpr(*_CLUSTER_LAYER_COLUMNS)


def write_cluster_maps(
    run: Run, areas: DataFrame, labelled: DataFrame, boundaries: DataFrame
) -> None:
    """Write both map layers for ``labelled`` and the duplicate keys, joining geometry only once."""
    join_inputs = with_area_code(boundaries), with_area_code(areas)
    key_profile = profile_join_keys(*join_inputs, AREA_KEY, list(MAP_SCALES), BY_METRO)
    duplicate_keys = get_duplicate_keys(key_profile, AREA_KEY).toDF(
        *AREA_KEY, "n_areas", "n_boundaries"
    )
    layer = burden_layer(labelled, boundaries, [ROW_ID, "cluster_id"], key_profile)
    unique_matches = anti_join_keys(
        run.store("burden_map", layer), duplicate_keys, AREA_KEY
    )
    clusters = unique_matches.selectExpr(*_CLUSTER_LAYER_COLUMNS)
    run.write(
        {"cluster_map": lambda: clusters, "repeated_keys": lambda: duplicate_keys}
    )


def repeated_keys(areas: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return the duplicate join keys that :func:`cluster_layer` excludes."""
    return (
        audit_join_keys(areas, boundaries).where("problem = 'repeated'").drop("problem")
    )

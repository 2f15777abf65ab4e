"""Ingest CSV extracts, ZIP archives and shapefiles into clean tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, lower

from arealens.operators.cleaning import existing_columns, select_existing
from arealens.operators.profiling import column_diagnostics
from arealens.operators.ranking import rank_first
from arealens.plans.columns import AREA_SPEC, BY_METRO, EXTRACT_COLUMNS, METRO
from arealens.runtime.lookups import join_summary
from arealens.runtime.storage import stage
from arealens.runtime.tasks import once
from arealens.sources.archives import parse_archive_cells, unpack_archives
from arealens.sources.csv_files import Extracts, extracts_in_roots
from arealens.sources.csv_text import split_records, with_header
from arealens.sources.sinks import publishing, write_bundle

CODE_ATTRIBUTE = "ZCTA5CE20"
# The studies reserve a null metro for aggregates across all metros.
UNKNOWN_METRO = "unknown"

_ARCHIVE_COLUMNS = ("archive_id", "file_name", "content", "location")


def with_metro_names(df: DataFrame, metros: DataFrame | None) -> DataFrame:
    """Add ``metro_name`` from the study configuration, falling back to the metro key."""
    if metros is None:
        return df.withColumn("metro_name", F.col(METRO))
    joined = join_summary(
        df.drop("metro_name"), metros.select(METRO, "metro_name"), BY_METRO, "left"
    )
    return joined.withColumn("metro_name", coalesce("metro_name", METRO))


def parse_extract_records(blocks: DataFrame) -> DataFrame:
    """Parse CSV blocks into typed records with the full extract schema and a ``too_long`` flag."""
    return split_records(blocks, EXTRACT_COLUMNS, AREA_SPEC)


def combine_extracts(
    extracts: Extracts, metros: DataFrame | None, output_dir: str
) -> DataFrame:
    """Clean, tag and union the first copy of each extract, and write the combined table.

    Also writes each column's null count and type, the copy used for each expected file (or that
    none was found), and the records that were dropped for having too many fields.
    """
    extracts.require_any()
    records = once(
        lambda: stage(with_metro_names(parse_extract_records(extracts.blocks), metros))
    )

    def get_valid_records() -> DataFrame:
        valid_records = records().where("NOT too_long")
        return valid_records.select(
            "file_id", "record_no", METRO, "metro_name", *EXTRACT_COLUMNS
        )

    def get_dropped_records() -> DataFrame:
        return (
            records()
            .where("too_long")
            .select(METRO, "file_name", "file_id", "record_no")
        )

    tables = {
        "combined.csv": get_valid_records,
        "diagnostics.csv": lambda: column_diagnostics(get_valid_records()),
        "files.csv": lambda: extracts.used,
        "dropped_records.csv": get_dropped_records,
    }
    write_bundle(extracts.used.sparkSession, tables, output_dir)
    return get_valid_records()


def areas_from_folders(
    spark: SparkSession,
    manifest: Mapping[str, str | Sequence[str]],
    roots: Sequence[str],
    output_dir: str,
    metros: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`combine_extracts` on per-metro CSV files to build the input for any study.

    Row IDs follow file order, and all rows belong to one district. Columns absent from every file
    are omitted so that studies can skip the analyses that need them.
    """
    extracts = extracts_in_roots(spark, manifest, roots, METRO)
    combined = combine_extracts(extracts, metros, output_dir)
    headers = with_header(extracts.blocks.where("records_before = 0"))
    headers = headers.selectExpr("explode(header) AS name")
    known_headers = headers.select(lower("name").alias("name")).where(
        F.col("name").isin(*EXTRACT_COLUMNS)
    )
    source_cols = known_headers.agg(collect_set("name")).first()[0]
    return combined.selectExpr(
        "shiftleft(file_id, 32) + record_no AS row_id",
        METRO,
        "0L AS district_id",
        *(col for col in EXTRACT_COLUMNS if col in source_cols or col == "zcta5ce"),
    )


def ingest_archives(archives: DataFrame, output_dir: str) -> DataFrame:
    """Write the cells of each archive's CSV file, and report the rejected archives with reasons."""
    with publishing(archives.sparkSession, output_dir) as run:
        cells = run.store(
            "cells", parse_archive_cells(select_existing(archives, _ARCHIVE_COLUMNS))
        )
        rejected_archives = cells.where("status != 'ok'").select(
            "archive_id", "file_name", "status"
        )
        run.write({"rejected.csv": lambda: rejected_archives})
    cells = run.read("cells")
    return cells.select(
        "archive_id", "record_no", "field_no", "status", "column_name", "cell"
    )


def combine_archives(
    archives: DataFrame, metros: DataFrame | None, output_dir: str
) -> DataFrame:
    """Clean, tag and union the extracts from all archives.

    Writes ``areas``, the input for any study, with one district per archive. Also writes the
    rejected archives with their reasons, and the records dropped for having too many fields.
    """
    blocks = unpack_archives(select_existing(archives, [METRO, *_ARCHIVE_COLUMNS]))
    # Give each rejected archive a placeholder record so that the same pass also finds rejections.
    blocks = blocks.fillna({"content": "-\n-", "records_before": 0})
    records = stage(with_metro_names(parse_extract_records(blocks), metros))
    valid_records = records.where("status = 'ok' AND NOT too_long")
    rejected_archives = records.where("status != 'ok'").select(
        "archive_id", "file_name", "status"
    )
    dropped_records = records.where("too_long").select(
        "archive_id", "file_name", "record_no"
    )
    tables = {
        "areas": lambda: _archive_records_to_areas(valid_records),
        "rejected.csv": lambda: rejected_archives,
        "dropped_records.csv": lambda: dropped_records,
    }
    write_bundle(archives.sparkSession, tables, output_dir)
    return valid_records.select(
        "archive_id", "record_no", METRO, "metro_name", *EXTRACT_COLUMNS
    )


def convert_boundaries(shapes: DataFrame, output_dir: str) -> DataFrame:
    """Write decoded shapefiles as a table of area codes and geometries, and report corrupt layers.

    If there is no ``district_id`` column, all layers belong to one district, as with CSV input.
    """
    if "district_id" not in shapes.columns:
        shapes = shapes.selectExpr("*", "0L AS district_id")
    metadata_exprs = [f"attributes['{CODE_ATTRIBUTE}'] AS zcta5ce20", "prj AS crs"]
    shapes = shapes.selectExpr("* EXCEPT (attributes, prj)", *metadata_exprs)
    boundaries = shapes.where("damage IS NULL").select(
        *("layer_id", "record_no", "district_id", "zcta5ce20", "geometry_wkb"),
        *("n_polygons", "n_rings", "n_points", "crs"),
    )
    id_cols = existing_columns(shapes, ["layer_id", "layer_path", "district_id"])
    corrupt_layers = shapes.where("damage IS NOT NULL").select(*id_cols, "damage")
    tables = {
        "boundaries": lambda: boundaries,
        "damaged_layers.csv": lambda: corrupt_layers,
    }
    write_bundle(shapes.sparkSession, tables, output_dir)
    return boundaries


def _archive_records_to_areas(records: DataFrame) -> DataFrame:
    """Assign row IDs in archive and record order. Archive IDs may be any 64-bit integers."""
    archive_ranks = rank_first(
        records.select("archive_id").distinct(), "archive_id", "archive_id"
    )
    return join_summary(records, archive_ranks, ["archive_id"]).selectExpr(
        "shiftleft(rank_no, 32) + record_no AS row_id",
        f"coalesce({METRO}, '{UNKNOWN_METRO}') AS {METRO}",
        "archive_id AS district_id",
        *EXTRACT_COLUMNS,
    )

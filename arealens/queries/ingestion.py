"""Queries that ingest and clean raw source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealens.functions.parsing import category_order, normalize_code
from arealens.operators.cleaning import clean
from arealens.plans import ingestion
from arealens.plans.columns import AREA_SPEC, INCOME_SEGMENTS, METRO, ROW_ID
from arealens.runtime.storage import new_temp_path, stage
from arealens.sources.csv_blocks import BLOCK_CHARACTERS, split_into_blocks
from arealens.sources.csv_files import extracts_in_table
from arealens.sources.csv_text import infer_schemas
from arealens.sources.shapefiles import decode_layers
from arealens.sources.tables import read_table, stream_table
from arealens.streaming.extracts import load_extracts


def combine_metro_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, tag, union and publish CSV extracts, reading each from the first root that has it."""
    files, metros = (
        read_table(spark, data_dir, name) for name in ("metro_files", "metros")
    )
    target_dir = output_dir or new_temp_path(spark, "extracts")
    return ingestion.combine_extracts(
        extracts_in_table(files, METRO), metros, target_dir
    )


def stream_metro_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the extracts as a stream; return null and non-null counts by metro and core measure."""
    files = stream_table(spark, data_dir, "metro_files")
    return load_extracts(
        files, output_dir or new_temp_path(spark, "loaded-extracts")
    ).finish()


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for every copy of each extract to detect schema drift and invalid text."""
    files = read_table(spark, data_dir, "metro_files").select("file_id", "content")
    fits_in_block = f"octet_length(content) <= {BLOCK_CHARACTERS}"
    blocks = split_into_blocks(files.where(f"NOT ({fits_in_block})")).drop(
        "records_before"
    )
    return infer_schemas(files.where(fits_in_block).union(blocks))


def ingest_zip_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every cell of each archive's single CSV file, plus one row per rejected archive."""
    archives = read_table(spark, data_dir, "area_archives")
    return ingestion.ingest_archives(
        archives, output_dir or new_temp_path(spark, "archives")
    )


def combine_archive_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the archived extracts into one typed area table and publish it as study input."""
    archives, metros = (
        read_table(spark, data_dir, name) for name in ("area_archives", "metros")
    )
    return ingestion.combine_archives(
        archives, metros, output_dir or new_temp_path(spark, "unzipped")
    )


def convert_boundary_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the area code and WKB geometry of each shape in every valid shapefile."""
    shapes = stage(decode_layers(read_table(spark, data_dir, "boundary_files")))
    return ingestion.convert_boundaries(
        shapes, output_dir or new_temp_path(spark, "boundaries")
    )


def clean_area_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the intake's string columns and add the segment order; invalid values become null."""
    cleaned_df = clean(read_table(spark, data_dir, "area_intake"), AREA_SPEC)
    if "income_segment" not in cleaned_df.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "segment_order", category_order("income_segment", INCOME_SEGMENTS)
    )


def normalize_area_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's five-digit join key, with and without padding of missing leading zeros."""
    return read_table(spark, data_dir, "areas").select(
        ROW_ID,
        "district_id",
        "zcta5ce",
        normalize_code("zcta5ce").alias("code"),
        normalize_code("zcta5ce", pad=True).alias("padded_code"),
    )

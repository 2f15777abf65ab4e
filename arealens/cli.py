"""Run a study or ingestion job on input files and write the results to an output folder."""

from __future__ import annotations

import argparse
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from arealens.functions.labels import slugify
from arealens.plans import (
    audits,
    equity,
    exploration,
    geography,
    ingestion,
    panel,
    pressure,
    typology,
)
from arealens.plans.columns import METRO
from arealens.runtime.session import build_session
from arealens.sources.archives import read_archive_folder, read_archive_table
from arealens.sources.bucketed import is_bucketed, read_bucketed
from arealens.sources.csv_files import read_csv
from arealens.sources.shapefiles import read_boundaries

PREVIEW_ROWS = 20
AREA_CODE_COLUMNS = ("zcta5ce", "zcta5ce20")

# Map each command to its help text and a handler that returns its main result DataFrame.
AREA_COMMANDS = {
    "combine": ("clean, tag and stack per-metro CSV extracts", lambda job: job.areas),
    "profile": (
        "describe every column, with pair plots and commute densities",
        lambda job: exploration.run_profile_study(job.areas, job.metros, job.output),
    ),
    "explore": (
        "distributions, slopes, correlations and a first model",
        lambda job: exploration.run_exploratory_study(job.areas, job.output),
    ),
    "tradeoff": (
        "the share of areas with high rents, long commutes or both",
        lambda job: exploration.run_tradeoff_study(job.areas, job.output),
    ),
    "equity": (
        "group tests and models by income and race",
        lambda job: equity.run_equity_study(job.areas, job.output),
    ),
    "disparity": (
        "adjusted Welch tests and models by stratum",
        lambda job: equity.run_disparity_study(job.areas, job.output),
    ),
    "pressure": (
        "the affordability-commute index and its tiers",
        lambda job: pressure.run_pressure_study(job.areas, job.metros, job.output),
    ),
    "typology": (
        "neighbourhood types with their maps and models",
        lambda job: typology.run_typology_study(
            job.areas, job.metros, job.boundaries, job.output
        ),
    ),
    "panel": (
        "rent burden month by month, with a fixed effect for every area",
        lambda job: panel.run_panel_study(job.areas, job.revisions, job.output),
    ),
}
TABLE_COMMANDS = {
    "missing": (
        "audit and fill the gaps of any table",
        lambda job: audits.run_missing_study(job.table, job.output, job.args.ids),
    ),
    "distributions": (
        "histograms and boxes for the numeric columns of any table",
        lambda job: audits.run_distribution_study(job.table, job.output, job.args.ids),
    ),
    "report": (
        "the full automatic profile of any table",
        lambda job: audits.run_profile_report(job.table, job.output, job.args.ids),
    ),
    "associations": (
        "rank correlation or Cramér's V for every pair of columns of any table",
        lambda job: audits.run_association_study(job.table, job.output, job.args.ids),
    ),
}
FOLDER_COMMANDS = {
    "unzip": (
        "read the one CSV file inside each archive of a folder",
        lambda job: ingestion.ingest_archives(
            read_archive_folder(*job.folder), job.output
        ),
    ),
    "combine-archives": (
        "stack the extracts in a folder of archives, each named after its metro",
        lambda job: ingestion.combine_archives(job.archives, None, job.output),
    ),
    "boundaries": (
        "convert a folder of shapefiles to a table of outlines",
        lambda job: ingestion.convert_boundaries(
            read_boundaries(*job.folder), job.output
        ),
    ),
    "bucket-boundaries": (
        "store a table of outlines in buckets by area, so that maps do not shuffle it",
        lambda job: geography.write_bucketed_boundaries(
            job.spark.read.parquet(job.args.path), job.output
        ),
    ),
}


class JobInputs:
    """Lazily loaded job inputs specified by the command-line arguments."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args
        self.output = args.output

    @cached_property
    def areas(self) -> DataFrame:
        if self.args.areas:
            return self.spark.read.parquet(self.args.areas)
        manifest = defaultdict(list)
        for metro, file_name in self.args.extract:
            manifest[metro].append(file_name)
        return ingestion.areas_from_folders(
            self.spark,
            manifest,
            self.args.roots,
            f"{self.output}/extracts",
            self.metros,
        )

    @cached_property
    def metros(self) -> DataFrame | None:
        return self.spark.read.parquet(self.args.metros) if self.args.metros else None

    @cached_property
    def boundaries(self) -> DataFrame:
        if is_bucketed(self.spark, self.args.boundaries):
            return read_bucketed(self.spark, self.args.boundaries)
        return self.spark.read.parquet(self.args.boundaries)

    @cached_property
    def revisions(self) -> DataFrame:
        return self.spark.read.parquet(self.args.revisions)

    @cached_property
    def table(self) -> DataFrame:
        string_cols = [*AREA_CODE_COLUMNS, *self.args.text]
        if self.args.path.endswith(".csv"):
            return read_csv(self.spark, self.args.path, text=string_cols)
        if self.args.path.endswith(".zip"):
            return read_archive_table(self.spark, self.args.path, string_cols)
        return self.spark.read.parquet(self.args.path)

    @cached_property
    def archives(self) -> DataFrame:
        file_stem_expr = f"left(file_name, length(file_name) - 4) AS {METRO}"
        archives_df = read_archive_folder(*self.folder).selectExpr("*", file_stem_expr)
        return archives_df.withColumn(METRO, slugify(METRO))

    @cached_property
    def folder(self) -> tuple[SparkSession, str]:
        return self.spark, self.args.path


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(prog="arealens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (help_text, handler) in (
        AREA_COMMANDS | TABLE_COMMANDS | FOLDER_COMMANDS
    ).items():
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--output", required=True, help="folder for the result tables"
        )
        if name in AREA_COMMANDS:
            _add_area_arguments(subparser)
        elif name in TABLE_COMMANDS:
            subparser.add_argument(
                "path", help="a Parquet table, or a .csv or .zip file"
            )
            subparser.add_argument(
                "--ids", nargs="*", default=[], help="row id, then other key columns"
            )
            subparser.add_argument(
                "--text",
                nargs="*",
                default=[],
                help="CSV columns to keep as text, like area codes",
            )
        else:
            subparser.add_argument("path", help="the folder to read")
        if name == "typology":
            subparser.add_argument(
                "--boundaries", required=True, help="Parquet table of outlines"
            )
        if name == "panel":
            subparser.add_argument(
                "--revisions", required=True, help="Parquet table of revisions"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its main result."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.run(JobInputs(spark, args)).show(PREVIEW_ROWS)


def _add_area_arguments(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--areas", help="Parquet table of area figures")
    source_group.add_argument(
        "--extract",
        nargs=2,
        action="append",
        metavar=("METRO", "FILE"),
        help="a metro's CSV extract; repeat for each file",
    )
    parser.add_argument(
        "--roots", nargs="+", default=["."], help="folders to search, in order"
    )
    parser.add_argument(
        "--metros", help="Parquet table of metro names and cluster counts"
    )

"""Read CSV files from any file system that Spark supports."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from arealens.functions.sql import quote
from arealens.operators.cleaning import CleaningSpec
from arealens.runtime.lookups import join_summary, materialize
from arealens.runtime.storage import find_file
from arealens.sources.csv_blocks import BLOCK_CHARACTERS, split_into_blocks, read_blocks
from arealens.sources.csv_text import parse_with_header, split_records, with_types

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class Extracts(NamedTuple):
    """The selected copy of each expected file (``used``) and its CSV text (``blocks``).

    Both DataFrames have ``file_id``, the tag column and ``file_name``. Blocks also have
    ``content``, plus ``records_before`` when the files have been split.
    """

    used: DataFrame
    blocks: DataFrame

    def require_any(self) -> None:
        """Raise if none of the expected files were found, which usually indicates a wrong path."""
        if self.used.where("found").isEmpty():
            raise FileNotFoundError(
                "None of the expected files lies in any of the roots."
            )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    text: Sequence[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files of any size that share one header; missing-value tokens become null.

    ``schema`` is matched by column name, and values that cannot be cast become null. Without it, an
    extra scan infers bigint, double or string for each column not in ``text``; list area codes
    there to preserve leading zeros. Files are read in parallel even if fields contain newlines, and
    records with more fields than the header are dropped. If the input has neither, pass
    ``multi_line=False`` to use Spark's faster built-in reader.
    """
    if multi_line:
        raw_df = parse_with_header(read_blocks(spark, [path]))
    else:
        raw_df = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    return with_types(raw_df, schema, text)


def extracts_in_table(
    files: DataFrame, tag: str, block_size: int = BLOCK_CHARACTERS
) -> Extracts:
    """Select the first available copy, in root order, for each ``tag`` and ``file_name``.

    ``files`` has one row per expected file and root, with ``file_id``, ``root_rank`` and
    ``content`` (null if the file is missing from that root). Selection uses only metadata, so
    content is not shuffled unless a selected file exceeds ``block_size``.
    """
    used = _select_first_copies(
        files.selectExpr("*", "bigint(octet_length(content)) AS n_bytes"), tag
    )
    selected = join_summary(files, used.where("found").select("file_id"), ["file_id"])
    selected = selected.select("file_id", tag, "file_name", "content")
    all_fit_in_block = used.where(col("n_bytes") > block_size).isEmpty()
    return Extracts(
        used, selected if all_fit_in_block else split_into_blocks(selected, block_size)
    )


def extracts_in_roots(
    spark: SparkSession,
    manifest: Mapping[str, str | Sequence[str]],
    roots: Sequence[str],
    tag: str,
) -> Extracts:
    """Search ``roots`` in order for the files in ``manifest``, which maps tag values to file names.

    Only the first copy of each file is read. Large files are read in parallel.
    """
    candidates = [
        (key, name, rank, *(find_file(spark, f"{root}/{name}") or (None, None)))
        for key, names in manifest.items()
        for name in ([names] if isinstance(names, str) else names)
        for rank, root in enumerate(roots, start=1)
    ]
    listing = spark.createDataFrame(
        [(file_id, *entry) for file_id, entry in enumerate(candidates, start=1)],
        f"file_id bigint, {quote(tag)} string, file_name string, root_rank int, "
        "path string, n_bytes bigint",
    ).coalesce(1)
    used = _select_first_copies(listing, tag)
    selected = join_summary(listing, used.where("found").select("file_id"), ["file_id"])
    paths = {
        (key, name): path for key, name, _, path, _ in reversed(candidates) if path
    }
    patterns = sorted(
        {_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths.values()}
    )
    blocks = join_summary(read_blocks(spark, patterns), selected, ["path"])
    return Extracts(used, blocks.drop("path", "root_rank", "n_bytes"))


def read_tagged(
    spark: SparkSession,
    manifest: Mapping[str, str | Sequence[str]],
    roots: Sequence[str],
    cols: Sequence[str],
    spec: CleaningSpec,
    tag: str = "metro_key",
) -> tuple[DataFrame, DataFrame]:
    """Union ``cols`` from the first copy of each expected file; also return the selected copies.

    Missing files are skipped. Raises FileNotFoundError if none are found.
    """
    extracts = extracts_in_roots(spark, manifest, roots, tag)
    extracts.require_any()
    records = split_records(extracts.blocks, cols, spec).where("NOT too_long")
    return records.select("file_id", "record_no", tag, *map(quote, cols)), extracts.used


def _select_first_copies(files: DataFrame, tag: str) -> DataFrame:
    """Return ``found``, ``root_rank``, ``file_id`` and ``n_bytes`` for each file's first copy."""
    first = "min(struct(root_rank, file_id, n_bytes)) FILTER (WHERE n_bytes IS NOT NULL) AS first"
    return materialize(
        files.groupBy(tag, "file_name")
        .agg(expr(first))
        .selectExpr(quote(tag), "file_name", "first IS NOT NULL AS found", "first.*")
    )

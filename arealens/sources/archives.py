"""Read ZIP archives that are each expected to contain exactly one top-level CSV file.

Nothing is extracted to disk, so an archive cannot affect other archives or later runs. The CSV is
decompressed as a stream and split into record-aligned blocks that can be parsed in parallel. Large
archives are read in place via their central directory, so there is no size limit (ZIP64).
"""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from arealens.operators.cleaning import existing_columns
from arealens.runtime.lookups import materialize
from arealens.runtime.tasks import decode_files
from arealens.sources.csv_blocks import (
    BLOCK_CHARACTERS,
    BLOCK_SCHEMA,
    repartition_blocks,
    stream_blocks,
)
from arealens.sources.csv_text import parse_with_header, split_cells, with_types
from arealens.sources.seekable import resolve_uri, open_seekable

# Archives up to this size are passed to tasks as bytes; larger ones are passed by path.
MAX_INLINE_BYTES = 16 << 20

# Raised by the standard library for truncated, corrupt, encrypted or unsupported archives.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_archive_folder(
    spark: SparkSession, path: str, max_inline_bytes: int = MAX_INLINE_BYTES
) -> DataFrame:
    """Return one row per file in a directory or glob, with ``archive_id`` and ``file_name``.

    Files up to ``max_inline_bytes`` are loaded into ``content``; larger ones get a ``location``.
    """
    files = spark.read.format("binaryFile").load(path)
    id_cols = (
        "xxhash64(path) AS archive_id",
        "substring_index(path, '/', -1) AS file_name",
    )
    small_df = files.where(f"length <= {max_inline_bytes}").selectExpr(
        *id_cols, "content"
    )
    large_df = files.where(f"length > {max_inline_bytes}").selectExpr(
        *id_cols, "path AS location"
    )
    return small_df.unionByName(large_df, allowMissingColumns=True)


def unpack_archives(
    archives: DataFrame, block_size: int = BLOCK_CHARACTERS
) -> DataFrame:
    """Unpack each archive's ``content`` into one row per CSV block and add a ``status`` column.

    Valid archives have status ``ok``. A rejected archive yields a single row with no content and
    status ``not_zip``, ``unreadable``, ``no_csv`` or ``several_csv``. If ``location`` is set, the
    archive is read from that path instead.
    """
    blocks = decode_files(
        archives.selectExpr("*", "endswith(file_name, '.zip') AS _named_zip"),
        ["_named_zip", *existing_columns(archives, ["content", "location"])],
        partial(_read_archive_blocks, block_size),
        f"status string, {BLOCK_SCHEMA}",
    )
    return repartition_blocks(blocks)


def parse_archive_cells(archives: DataFrame) -> DataFrame:
    """Return one row per CSV cell; a rejected archive yields a single row numbered 0."""
    return (
        split_cells(unpack_archives(archives))
        .where("status != 'ok' OR record_no IS NOT NULL")
        .fillna(0, ["record_no", "field_no"])
    )


def read_zipped_csv(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read the archives in a directory or glob with :func:`parse_archive_cells`.

    If ``strict`` is set, a rejected archive fails the job.
    """
    cells = parse_archive_cells(read_archive_folder(spark, path))
    if strict:
        return cells.where(
            "IF(status = 'ok', true, raise_error(file_name || ': ' || status))"
        )
    return cells


def read_archive_table(
    spark: SparkSession, path: str, text: Sequence[str] = ()
) -> DataFrame:
    """Read the CSV file in a single archive, naming columns from its header and inferring types.

    Columns listed in ``text`` remain strings. Raises ValueError if the archive is rejected or
    ``path`` does not match exactly one file.
    """
    if spark.read.format("binaryFile").load(path).count() != 1:
        raise ValueError(f"{path} does not name exactly one archive.")
    blocks = materialize(unpack_archives(read_archive_folder(spark, path)))
    if (status := blocks.select("status").first().status) != "ok":
        raise ValueError(f"{path}: {status}")
    return with_types(parse_with_header(blocks), text=text)


def _read_archive_blocks(
    block_size: int, named_zip: bool, content: bytes | None, location: str | None = None
) -> Iterator[dict]:
    if not named_zip:
        yield {"status": "not_zip"}
        return
    with (
        open_seekable(*resolve_uri(location))
        if location
        else io.BytesIO(content or b"")
    ) as file:
        yield from _read_single_csv(block_size, file)


def _read_single_csv(block_size: int, file: BinaryIO) -> Iterator[dict]:
    try:
        archive = zipfile.ZipFile(file)
        # A member's CRC is only checked at EOF, so read every member before emitting any blocks.
        for member in archive.infolist():
            with archive.open(member) as stream:
                while stream.read(BLOCK_CHARACTERS):
                    pass
    except _CORRUPTION_ERRORS:
        yield {"status": "unreadable"}
        return
    csv_names = [
        name for name in archive.namelist() if name.endswith(".csv") and "/" not in name
    ]
    if len(csv_names) != 1:
        yield {"status": "several_csv" if csv_names else "no_csv"}
        return
    with io.TextIOWrapper(
        archive.open(*csv_names), "utf-8-sig", "replace", newline=""
    ) as stream:
        yield from (
            {"status": "ok"} | block for block in stream_blocks(stream, block_size)
        )

"""Split large CSV files into record-aligned blocks so that one file can be parsed in parallel.

Each block is a self-contained CSV: ``content`` starts with the file's header, and
``records_before`` counts the data records in the preceding blocks. Quoted fields may contain
newlines, so record boundaries are found by tracking the quote state of the preceding text.

An unterminated quote turns the rest of the file into one record. Rather than have a task buffer
more than ``MAX_RECORD_CHARACTERS`` of a record, the job fails and reports where that record starts.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, TextIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from arealens.functions.sql import literal
from arealens.runtime.lookups import join_summary, materialize, get_table_size
from arealens.runtime.tasks import decode_files
from arealens.sources.csv_text import PLAIN_RECORD, RECORD

BLOCK_CHARACTERS = 1 << 20
MAX_RECORD_CHARACTERS = 1 << 27
BLOCK_SCHEMA = "content string, records_before bigint"

_SCAN_RESULT_SCHEMA = "struct<head int, records bigint, ends_inside boolean>"
_CHUNK_SCHEMA = f"""
    path string, place array<bigint>, text string, from_outside {_SCAN_RESULT_SCHEMA}, from_inside {_SCAN_RESULT_SCHEMA}
"""


class ScanResult(NamedTuple):
    """The result of scanning a chunk of lines for record boundaries.

    ``head`` is the number of leading characters that continue the previous record, ``records`` is
    the number of records that start in the chunk, and ``ends_inside`` is whether the chunk ends
    inside a quoted field.
    """

    head: int
    records: int
    ends_inside: bool


def scan_lines(text: str, in_quotes: bool) -> ScanResult:
    """Count the records that start in a chunk of complete lines, given its initial quote state."""
    if '"' not in text:
        unquoted_result = ScanResult(0, len(re.findall(PLAIN_RECORD, text)), False)
        return ScanResult(len(text), 0, True) if in_quotes else unquoted_result
    # Append a sentinel line, which parses as a separate record unless a quote is still open.
    records = re.findall(RECORD, '"' * in_quotes + text + "\n.")
    ends_in_quotes = records[-1] != "."
    head = min(len(records[0]) - 1, len(text)) if in_quotes else 0
    return ScanResult(
        head, len(records) - in_quotes - (not ends_in_quotes), ends_in_quotes
    )


def stream_blocks(stream: TextIO, size: int = BLOCK_CHARACTERS) -> Iterator[dict]:
    """Read a non-seekable CSV stream sequentially and yield its blocks (always at least one)."""
    header = ""
    buffer = ""
    in_quotes = False
    n_emitted = 0
    n_started = 0
    continuation_len = 0
    while text := stream.read(size) + stream.readline():
        head, n_records, in_quotes = scan_lines(text, in_quotes)
        if continuation_len + head > MAX_RECORD_CHARACTERS:
            raise _record_too_long_error(n_started - 1, "a CSV file")
        continuation_len = 0 if n_records else continuation_len + head
        if n_records and n_started > n_emitted:
            yield {
                "content": header + buffer + text[:head],
                "records_before": max(n_emitted - 1, 0),
            }
            header = header or re.search(RECORD, buffer + text[:head])[0] + "\n"
            buffer = ""
            text = text[head:]
            n_emitted = n_started
        buffer = buffer + text
        n_started = n_started + n_records
    yield {"content": header + buffer, "records_before": max(n_emitted - 1, 0)}


def split_into_blocks(files: DataFrame, size: int = BLOCK_CHARACTERS) -> DataFrame:
    """Split each file's ``content`` into one row per block."""

    def split_content(content: str) -> Iterator[dict]:
        return stream_blocks(
            io.StringIO(content.removeprefix("\ufeff"), newline=""), size
        )

    return repartition_blocks(
        decode_files(files, ["content"], split_content, BLOCK_SCHEMA)
    )


def repartition_blocks(blocks: DataFrame) -> DataFrame:
    """Rebalance each file's blocks across partitions. Parsing costs far more than this shuffle."""
    return blocks.hint(
        "rebalance", *(col for col in blocks.columns if col != "content")
    )


def read_blocks(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Read CSV files of any size into blocks with their ``path``, using Spark's input splits.

    A task cannot know whether its lines start inside quotes, so it scans them for both cases. The
    actual quote state is then resolved per file from the small scan results, and the only text
    shuffled is the continuation of records that span chunks.
    """
    lines = spark.read.text(list(patterns), lineSep="\n")
    lines = lines.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        "make_valid_utf8(value) AS line",
    )
    chunks = materialize(lines.mapInArrow(_scan_chunks, _CHUNK_SCHEMA))
    scan_results = materialize(_resolve_quote_states(chunks))
    if get_table_size(chunks).bytes > MAX_RECORD_CHARACTERS:
        _require_bounded_records(scan_results)
    chunks = join_summary(chunks, scan_results, ["path", "place"])
    tails = (
        chunks.where("head > 0")
        .groupBy("path", F.col("owner").alias("place"))
        .agg(
            expr(
                "sort_array(collect_list(struct(place, left(text, head) AS end))).end AS ends"
            )
        )
    )
    blocks = join_summary(
        chunks.where("records > 0"), tails, ["path", "place"], "left"
    ).selectExpr(
        "path", "earlier", "concat_ws('', substring(text, head + 1), ends) AS content"
    )
    header_expr = f"regexp_extract(content, {literal(RECORD)}, 0) AS header"
    headers = blocks.where("earlier = 0").selectExpr("path", header_expr)
    return join_summary(blocks, headers, ["path"]).selectExpr(
        "url_decode(replace(path, '+', '%2B')) AS path",
        r"IF(earlier = 0, content, header || '\n' || content) AS content",
        "greatest(earlier - 1, 0) AS records_before",
    )


def _require_bounded_records(scan_results: DataFrame) -> None:
    """Check record continuations against the length limit before any text is shuffled."""
    continuation_lengths = scan_results.groupBy("path", "owner").agg(
        F.sum("head").alias("overhang"), expr("min(earlier) - 1 AS record_no")
    )
    for row in continuation_lengths.where(
        F.col("overhang") > MAX_RECORD_CHARACTERS
    ).take(1):
        raise _record_too_long_error(row.record_no, row.path)


def _record_too_long_error(record_no: int, file: str) -> ValueError:
    return ValueError(
        f"Record {record_no} of {file} runs on for over {MAX_RECORD_CHARACTERS} characters; "
        "it probably has a quote that is never closed."
    )


def _scan_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group each batch's lines into bounded chunks per split and scan from both quote states."""
    scan_type = pa.struct(
        {"head": pa.int32(), "records": pa.int64(), "ends_inside": pa.bool_()}
    )
    for batch_index, batch in enumerate(batches):
        lines = batch["line"].to_pylist()
        chunk_keys = [
            batch["path"].dictionary_encode().indices.to_numpy(),
            batch["split"].to_numpy(),
            np.cumsum([len(line) for line in lines]) // BLOCK_CHARACTERS,
        ]
        boundaries = np.flatnonzero(np.diff(chunk_keys).any(axis=0)) + 1
        for start, stop in pairwise([0, *boundaries, len(lines)]):
            text = "\n".join(lines[start:stop]) + "\n"
            chunk = {
                "path": batch["path"][start : start + 1],
                "place": [[chunk_keys[1][start], batch_index, start]],
                "text": [text],
                "from_outside": pa.array([scan_lines(text, False)], scan_type),
                "from_inside": pa.array([scan_lines(text, True)], scan_type),
            }
            yield pa.record_batch(chunk)


def _resolve_quote_states(chunks: DataFrame) -> DataFrame:
    """Select the scan result that matches each chunk's actual initial quote state.

    Also adds ``earlier``, the number of records started in preceding chunks, and ``owner``, the
    chunk that starts the record continued by this chunk's head.

    A chunk either resets the quote state to a fixed value, preserves it or toggles it. Its initial
    state is therefore the value of the last reset with all later toggles applied.
    """
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    window = f"OVER (PARTITION BY path ORDER BY place {window_frame})"
    is_toggle = "int(from_outside.ends_inside AND NOT from_inside.ends_inside)"
    is_reset = "from_outside.ends_inside = from_inside.ends_inside"
    last_reset = f"last(IF({is_reset}, int(from_inside.ends_inside) + flips, NULL), true) {window}"
    scan_expr = (
        f"IF((coalesce({last_reset}, 0) + flips) % 2 = 1, from_inside, from_outside)"
    )
    return (
        chunks.drop("text")
        .selectExpr("*", f"coalesce(sum({is_toggle}) {window}, 0) AS flips")
        .selectExpr("path", "place", f"{scan_expr} AS reading")
        .selectExpr(
            "path",
            "place",
            "reading.head",
            "reading.records",
            f"coalesce(sum(reading.records) {window}, 0) AS earlier",
            f"last(IF(reading.records > 0, place, NULL), true) {window} AS owner",
        )
    )

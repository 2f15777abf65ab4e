"""Pack documents into training sequences using shortest-pack-first (Krell et al., 2021).

The packing plan is built from the length histogram alone, so its size depends on the sequence
length rather than the corpus size. It lists patterns of chunk lengths and the number of sequences
using each. The chunk ranked r among those of its length is assigned the r-th slot for that length.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    from_json,
    inline,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from arealens.functions.sql import quote
from arealens.llm.arrays import lengths_to_offsets, concat_ranges, to_list_array
from arealens.llm.byte_pairs import BytePairEncoder
from arealens.llm.segments import CHUNK_BYTES, ID_DTYPE
from arealens.llm.texts import TextBatch, map_texts
from arealens.runtime.storage import stage

# Ranks are computed within hash buckets of each length: at most this many, plus one per length.
RANK_SLICES = 32_768
MIN_SLICE_ROWS = 128

_PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
]


@dataclass(frozen=True)
class PackingPattern:
    """A sequence layout of ordered (length, copies) pairs, and how many ``sequences`` use it."""

    contents: tuple[tuple[int, int], ...]
    sequences: int


def chunk_documents(
    docs: DataFrame,
    encoder: BytePairEncoder,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into chunks of at most ``capacity`` tokens.

    Returns one row per chunk with the document id, ``start``, ``length``, ``doc_tokens`` and
    ``ids`` (little-endian uint32). A null or empty text yields one chunk holding only ``end_id``.
    Duplicate rows are kept, other columns are dropped, and empty input produces empty output.
    Long texts are tokenized segment by segment, but a single task holds all of a text's token ids.
    """

    def chunk_batch(texts: TextBatch) -> dict:
        ids, offsets = encoder.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        n_chunks = -(-doc_tokens // capacity)
        starts = capacity * concat_ranges(np.zeros_like(n_chunks), n_chunks)
        doc_tokens = np.repeat(doc_tokens, n_chunks)
        lengths = np.minimum(doc_tokens - starts, capacity)
        buffers = [
            None,
            pa.py_buffer(ID_DTYPE.itemsize * lengths_to_offsets(lengths)),
            pa.py_buffer(ids),
        ]
        binary_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
        chunks = pa.StructArray.from_arrays(
            [starts, lengths, doc_tokens, binary_ids],
            ["start", "length", "doc_tokens", "ids"],
        )
        return {"pieces": to_list_array(chunks, lengths_to_offsets(n_chunks))}

    schema = (
        "pieces array<struct<start long, length long, doc_tokens long, ids binary>>"
    )
    chunked = map_texts(docs, text_col, chunk_batch, schema, CHUNK_BYTES)
    return chunked.select(quote(id_col), inline("pieces"))


def pack_pieces(chunks: DataFrame, capacity: int, id_col: str = "doc_id") -> DataFrame:
    """Pack chunks by ``length``, adding ``sequence_id`` and ``offset``, both contiguous from 0.

    Chunks are keyed by ``id_col`` and ``start``, so input row order does not matter.
    Duplicate rows and rows with a null id each get their own slot. Raises ValueError if a length is
    null or not between 1 and ``capacity``.
    """
    chunks = stage(chunks.drop("sequence_id", "offset"))
    histogram = _collect_length_histogram(chunks, capacity)
    return _assign_placements(
        chunks, histogram, shortest_pack_first(histogram, capacity), id_col
    )


def pack_with_splitting(
    chunks: DataFrame,
    capacity: int,
    max_padding: float = 0.05,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    id_col: str = "doc_id",
) -> DataFrame:
    """Pack ``chunk_documents`` output like ``pack_pieces``, splitting chunks to reduce padding.

    Many chunks of a length that packs poorly, such as duplicates just over half a sequence long,
    leave unfillable gaps. Those lengths are split if the padding ratio exceeds ``max_padding``.
    The chunks are staged first, so each text is tokenized once either way. ``finish`` projects the
    final chunks to the columns to carry through the shuffle, which must include the id, ``start``
    and ``length``.
    """
    staged = stage(chunks.drop("sequence_id", "offset"))
    histogram = _collect_length_histogram(staged, capacity)
    splits, patterns = plan_with_splits(histogram, capacity, max_padding)
    projected = finish(_split_pieces(staged, splits) if splits else staged)
    return _assign_placements(
        projected, _histogram_after_splits(histogram, splits), patterns, id_col
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate packed chunks into rows of ``sequence_id``, padded ``ids`` and ``lengths``."""
    padding = lit(np.array([pad_id], ID_DTYPE).tobytes())
    chunks = sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            rpad(ids, capacity * ID_DTYPE.itemsize, padding).alias("ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign chunk lengths in bulk, longest first, to the patterns with the most free capacity.

    If a length fits no existing pattern, new ones are created with as many copies as fit. Each
    length adds at most two patterns.
    """
    heap: list[tuple[int, tuple[tuple[int, int], ...], int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and heap and heap[0][0] + length <= capacity:
            used, contents, count = heapq.heappop(heap)
            if count > remaining:
                heapq.heappush(heap, (used, contents, count - remaining))
            *prefix, (last_length, copies) = contents
            extended = (
                (*prefix, (last_length, copies + 1))
                if last_length == length
                else (*contents, (length, 1))
            )
            heapq.heappush(heap, (used + length, extended, min(count, remaining)))
            remaining -= min(count, remaining)
        n_full, remainder = divmod(remaining, capacity // length)
        for copies, count in ((capacity // length, n_full), (remainder, 1)):
            if copies and count:
                heapq.heappush(heap, (copies * length, ((length, copies),), count))
    return [
        PackingPattern(contents, count)
        for _, contents, count in sorted(heap, reverse=True)
    ]


def plan_with_splits(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> tuple[dict[int, list[int]], list[PackingPattern]]:
    """Return a mapping from each length to split to its part lengths, and the resulting patterns.

    Halves, quarters and so on of the capacity pack well together. While the plan has too much
    padding, the largest such fraction is split off each underfilled pattern's longest other length.
    """
    fractions = [capacity >> shift for shift in range(capacity.bit_length())]
    total_tokens = sum(length * count for length, count in histogram.items())
    min_fill = capacity * (1 - max_padding)
    splits = {}
    while True:
        patterns = shortest_pack_first(
            _histogram_after_splits(histogram, splits), capacity
        )
        if sum(pattern.sequences for pattern in patterns) <= math.ceil(
            total_tokens / min_fill
        ):
            return splits, patterns
        lengths_to_split = set()
        for pattern in patterns:
            if sum(length * copies for length, copies in pattern.contents) < min_fill:
                lengths_to_split.update(
                    [n for n, _ in pattern.contents if n not in fractions][:1]
                )
        if not lengths_to_split:
            return splits, patterns
        for length in histogram:
            *prefix, remainder = splits.get(length, [length])
            if remainder in lengths_to_split:
                part_length = next(
                    fraction for fraction in fractions if fraction < remainder
                )
                splits[length] = [*prefix, part_length, remainder - part_length]


def _histogram_after_splits(
    histogram: Mapping[int, int], splits: Mapping[int, list[int]]
) -> Counter[int]:
    counts = Counter()
    for length, count in histogram.items():
        for part_length in splits.get(length, [length]):
            counts[part_length] += count
    return counts


def _split_pieces(chunks: DataFrame, splits: Mapping[int, list[int]]) -> DataFrame:
    """Replace each chunk whose length is in ``splits`` with one row per part."""
    rows = [
        {"length": length, "_skipped": part_offset, "_taken": part_length}
        for length, parts in splits.items()
        for part_offset, part_length in zip(accumulate(parts, initial=0), parts)
    ]
    parts = broadcast(chunks.sparkSession.createDataFrame(pa.Table.from_pylist(rows)))
    part_offset = coalesce("_skipped", lit(0))
    part_length = coalesce("_taken", "length")
    ids = substring(
        "ids", ID_DTYPE.itemsize * part_offset + 1, ID_DTYPE.itemsize * part_length
    )
    return (
        chunks.join(parts, "length", "left")
        .withColumns(
            {"start": col("start") + part_offset, "length": part_length, "ids": ids}
        )
        .select(*map(quote, chunks.columns))
    )


def _collect_length_histogram(chunks: DataFrame, capacity: int) -> dict[int, int]:
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    return histogram


def _assign_placements(
    chunks: DataFrame,
    histogram: Mapping[int, int],
    patterns: list[PackingPattern],
    id_col: str,
) -> DataFrame:
    """Join each chunk to its slot in the packing patterns on length and rank."""
    rows = np.array(list(_iter_placements(patterns)), np.int64)
    table = pa.table(
        list(rows.reshape(-1, len(_PLACEMENT_COLUMNS)).T), _PLACEMENT_COLUMNS
    )
    placements = broadcast(chunks.sparkSession.createDataFrame(table))
    return (
        _rank_pieces(chunks, histogram, id_col)
        .join(placements, "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def _iter_placements(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_PLACEMENT_COLUMNS`` row with the rank range for each length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.contents:
            end_rank = next_rank[length] + copies * pattern.sequences
            yield length, next_rank[length], end_rank, copies, first_sequence, offset
            next_rank[length], offset = end_rank, offset + copies * length
        first_sequence += pattern.sequences


def _rank_pieces(
    chunks: DataFrame, histogram: Mapping[int, int], id_col: str
) -> DataFrame:
    """Return each ``piece`` with its ``length`` and ``rank``, salting lengths to avoid skew."""
    bucket_rows = max(sum(histogram.values()) // RANK_SLICES + 1, MIN_SLICE_ROWS)
    buckets_by_length = [
        histogram.get(n, 0) // bucket_rows + 1
        for n in range(max(histogram, default=0) + 1)
    ]
    n_buckets = from_json(lit(str(buckets_by_length)), "array<long>")[col("length")]
    salted = chunks.select(
        struct("*").alias("piece"),
        "length",
        pmod(xxhash64(quote(id_col), "start"), n_buckets).alias("slice"),
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - col("count")
    counts = salted.groupBy("length", "slice").count()
    bucket_offsets = broadcast(
        counts.select("length", "slice", rank_offset.alias("before"))
    )
    bucket_window = Window.partitionBy("length", "slice").orderBy(
        f"piece.{quote(id_col)}", "piece.start"
    )
    numbered = salted.withColumn("within", row_number().over(bucket_window) - 1)
    return numbered.join(bucket_offsets, ["length", "slice"]).selectExpr(
        "piece", "length", "before + within AS rank"
    )

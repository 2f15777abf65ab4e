"""Vectorized text processing inside Spark tasks, with one UTF-8 byte array per batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from arealens.functions.sql import quote
from arealens.llm.arrays import (
    GOLDEN_GAMMA,
    bounded_slices,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    release_memory,
    row_sums,
)
from arealens.runtime.tasks import register_pickle_by_value

# Texts are processed in chunks of this many bytes to bound task memory. Each row also counts for a
# fixed overhead, so that a chunk of empty texts is bounded too.
CHUNK_BYTES = 1 << 20
ROW_BYTES = 256
# Spark's default allows 64 MB Arrow batches, and the JVM and Python each hold several copies.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20

WHITESPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

Columns = Mapping[str, np.ndarray | pa.Array]

register_pickle_by_value()


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in a batch of texts. ``offsets`` delimits each text's words."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of every word n-gram within each text."""
        count = max(len(self.hashes) - n + 1, 0)
        hashes = self.hashes[:count]
        for shift in range(1, n):
            hashes = hashes * GOLDEN_GAMMA + self.hashes[shift : shift + count]
        start_indices = np.flatnonzero(self.owners[:count] == self.owners[n - 1 :])
        return start_indices, mix64(hashes[start_indices])

    def echoes(self) -> np.ndarray:
        """Return a mask of the words that repeat the previous word in the same text."""
        is_repeat = np.zeros(len(self.hashes), bool)
        is_repeat[1:] = (self.hashes[1:] == self.hashes[:-1]) & (
            self.owners[1:] == self.owners[:-1]
        )
        return is_repeat


class TextBatch:
    """Non-null texts stored contiguously in the byte array ``data``, delimited by ``offsets``."""

    def __init__(self, strings: pa.Array):
        strings = strings.cast(pa.large_string())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        self.offsets = offsets - offsets[0]
        # Pad the buffer so that an 8-byte read is in bounds at any offset.
        self._padded = bytes(data[offsets[0] : offsets[-1]]) + bytes(8)
        self.data = np.frombuffer(self._padded, np.uint8)[:-8]
        self.strings = self.between(self.offsets)

    def __len__(self) -> int:
        return len(self.strings)

    def between(self, boundaries: np.ndarray) -> pa.Array:
        """Return a zero-copy view of the strings between consecutive byte offsets."""
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self._padded)]
        return pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in ``byte_values``."""
        table = bytes(byte in byte_values for byte in range(256))
        return np.frombuffer(self._padded.translate(table), bool)[:-8]

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of Unicode code points and the offsets of the texts within it."""
        points = np.frombuffer(self._padded.decode().encode("utf-32-le"), np.uint32)[
            :-8
        ]
        return points, lengths_to_offsets(pc.utf8_length(self.strings).to_numpy())

    def packed(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack each range of up to eight bytes into a little-endian uint64."""
        sliding_windows = np.ndarray(len(self.data), "<u8", self._padded, strides=(1,))
        return sliding_windows[starts] & _LOW_BYTE_MASKS[lengths]

    def words(self, separators: bytes = WHITESPACE) -> WordSpans:
        """Split the texts on ``separators`` and return word spans with a 64-bit hash of each."""
        is_separator = self.among(separators)
        is_boundary = np.zeros(len(is_separator) + 1, bool)
        is_boundary[self.offsets] = True
        is_boundary[1:-1] |= is_separator[1:] != is_separator[:-1]
        boundaries = np.flatnonzero(is_boundary)
        is_word = ~is_separator[boundaries[:-1]]
        starts = boundaries[:-1][is_word]
        lengths = np.diff(boundaries)[is_word]
        offsets = np.searchsorted(starts, self.offsets)
        return WordSpans(
            starts,
            lengths,
            offsets,
            offsets_to_row_indices(offsets),
            self._hashes(starts, lengths),
        )

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash each range by summing its 8-byte block hashes, salted with the remaining length."""

        def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                self.packed(positions, np.minimum(remaining, 8))
                + remaining.astype(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_blocks(starts, lengths)
        long_ranges = np.flatnonzero(lengths > 8)
        n_blocks = (lengths[long_ranges] - 1) // 8
        range_ids = np.repeat(long_ranges, n_blocks)
        block_offsets = 8 * concat_ranges(np.ones_like(n_blocks), n_blocks)
        tail_hashes = hash_blocks(
            starts[range_ids] + block_offsets, lengths[range_ids] - block_offsets
        )
        hashes[long_ranges] += row_sums(
            tail_hashes, lengths_to_offsets(n_blocks), np.uint64
        )
        return hashes


def sanitize_text(col: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(F.col(quote(col)).cast("string"), lit("")))


def explode_structs(
    df: DataFrame, structs: Column, field_names: list[str]
) -> DataFrame:
    """Explode ``structs`` into one row per struct, whose fields replace columns of the same name.

    Using a generator also stops the optimizer from duplicating the expression in later filters.
    """
    replaced_cols = {name.lower() for name in field_names}
    passthrough_cols = [
        quote(name) for name in df.columns if name.lower() not in replaced_cols
    ]
    return df.select(*passthrough_cols, inline(structs))


def map_column(
    df: DataFrame,
    source: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    size_fn: Callable[[pa.Array], pa.Array] = pc.binary_length,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of ``source`` and add the resulting columns, without a shuffle.

    Only ``source`` is serialized to the Python workers. Each task has its own copy of ``func``. If
    ``BATCH_SETTING`` is unset in the session, it is lowered to ``BATCH_BYTES``.
    """
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for batch in batches:
            for row_slice in bounded_slices(
                size_fn(batch).to_numpy() + ROW_BYTES, chunk_bytes
            ):
                table = pa.table(dict(func(batch[row_slice]))).select(return_type.names)
                yield table.cast(
                    pa.schema(arrow_fields)
                ).to_struct_array().combine_chunks()

    return explode_structs(
        df, array(arrow_udf(process_batches, return_type)(source)), return_type.names
    )


def map_texts(
    docs: DataFrame,
    text_col: str,
    func: Callable[[TextBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of whole texts and add the resulting columns."""

    def process_chunk(chunk: pa.Array) -> Columns:
        return func(TextBatch(chunk))

    return map_column(
        docs, sanitize_text(text_col), process_chunk, schema, chunk_bytes=chunk_bytes
    )

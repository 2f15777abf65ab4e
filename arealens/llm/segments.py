"""Segment-level caching for tokenizers.

A tokenizer never merges characters across certain boundaries, such as the end of a word. Splitting
there yields short, mostly repeated segments, so only about a tenth of a corpus has to be encoded.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arealens.llm.texts import TextBatch

# Token ids are packed as little-endian unsigned 32-bit integers.
ID_DTYPE = np.dtype("<u4")
CHUNK_BYTES = 2 << 20

_MAX_REMEMBERED_BYTES = 20 << 20

EncodeFn = Callable[[list[str]], list[bytes]]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class SegmentCache:
    """Size-bounded, per-task cache from segments to packed token ids, backed by Arrow arrays."""

    def __init__(self):
        self._segments = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def encode(
        self, texts: TextBatch, split_mask: np.ndarray, encode_fn: EncodeFn
    ) -> tuple[np.ndarray, ...]:
        """Return flat token ids and row offsets, splitting before each byte in ``split_mask``."""
        split_mask = np.append(split_mask, True)
        split_mask[texts.offsets] = True
        boundaries = np.flatnonzero(split_mask)
        _, byte_offsets, packed_ids = self._look_up(
            texts.between(boundaries), encode_fn
        ).buffers()
        byte_offsets = np.frombuffer(byte_offsets, np.int64, len(boundaries))
        offsets = (
            byte_offsets[np.searchsorted(boundaries, texts.offsets)]
            // ID_DTYPE.itemsize
        )
        return np.frombuffer(packed_ids, ID_DTYPE, offsets[-1]), offsets

    def _look_up(self, segments: pa.Array, encode_fn: EncodeFn) -> pa.Array:
        # Frequent segments tend to be cached early, so evict the newest entries first.
        while self._segments.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            oldest_half = slice(len(self._ids) // 2)
            self._segments, self._ids = (
                self._segments[oldest_half],
                self._ids[oldest_half],
            )
        segments = segments.dictionary_encode()
        matches = pc.index_in(self._segments, segments.dictionary)
        cache_indices = np.full(len(segments.dictionary), -1)
        cache_indices[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._ids) + np.arange(len(misses))
        new_segments = segments.dictionary.take(misses)
        new_ids = pa.array(
            encode_fn(new_segments.to_numpy(zero_copy_only=False).tolist()),
            self._ids.type,
        )
        self._segments = pa.concat_arrays([self._segments, new_segments])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices).take(segments.indices)

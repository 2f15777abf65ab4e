"""Detect and collapse periodic repetition in text, as seen in degenerate model output and spam.

A run of period q contains at least q consecutive words that equal the word q positions later. It is
therefore enough to probe every q-th word for each q, about n log n probes in total (a harmonic
sum). Each matching probe is extended in both directions in constant time using ``extensions``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from arealens.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_list_array,
)
from arealens.llm.extensions import LongestCommonExtensionIndex
from arealens.llm.texts import TextBatch, map_texts

MIN_RUN_WORDS = 12

_PROBES_PER_BLOCK = 1 << 18
_RUNS_SCHEMA = """
    n_words long, runs array<struct<start long, length long, period long>>, n_dropped long,
    collapsed string
"""


def find_periodic_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``runs``, ``n_dropped`` and the ``collapsed`` text with repetitions removed.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run is maximal
    and has a ``start``, a ``length`` of at least ``min_words`` and at least two periods, and its
    smallest ``period``. Runs may overlap and are sorted by start, then period. ``n_dropped`` counts
    the words that fall in any run after its first period. ``collapsed`` omits those words and joins
    the rest with single spaces.

    Null text is treated as empty and has no runs. Rows are processed independently, including
    duplicates. Existing columns are kept unless a new column replaces them. Empty input produces
    empty output. Texts are never chunked: each needs about 200 bytes of task memory per word and
    O(n log n) time.
    """

    def collapse_batch(texts: TextBatch) -> dict:
        words, offsets = _split_words(texts)
        starts, lengths, periods = detect_runs(
            words.dictionary_encode().indices, offsets, min_words
        )
        boundary_counts = (
            np.bincount(starts + x, minlength=len(words) + 1)
            for x in (periods, lengths)
        )
        retained_idx = np.flatnonzero(np.subtract(*boundary_counts).cumsum()[:-1] == 0)
        retained_offsets, run_offsets = (
            np.searchsorted(x, offsets) for x in (retained_idx, starts)
        )
        fields = [
            starts - offsets[offsets_to_row_indices(run_offsets)],
            lengths,
            periods,
        ]
        runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
        separator = pa.scalar(" ", words.type)
        return {
            "n_words": np.diff(offsets),
            "runs": to_list_array(runs, run_offsets),
            "n_dropped": np.diff(offsets - retained_offsets),
            "collapsed": pc.binary_join(
                to_list_array(words.take(retained_idx), retained_offsets), separator
            ),
        }

    return map_texts(docs, text_col, collapse_batch, _RUNS_SCHEMA)


def detect_runs(
    word_ids: np.ndarray | pa.Array, offsets: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the starts, lengths and periods of each row's runs, sorted by start, then period.

    Starts index into the flat array of non-negative ``word_ids``. Rows are searched as one
    sequence, separated by unique sentinel values.
    """
    sentinel_ids = np.arange(len(offsets))
    symbols = np.insert(np.asarray(word_ids, np.int32), offsets, -1 - sentinel_ids)
    forward_lce = LongestCommonExtensionIndex(symbols)
    backward_lce = LongestCommonExtensionIndex(symbols[::-1])
    candidates = [np.empty((3, 0), np.int64)]
    for positions, periods in _matching_probes(
        symbols, offsets + sentinel_ids, min_words
    ):
        reversed_positions = len(symbols) - positions
        left_lengths = backward_lce.lengths(
            reversed_positions, reversed_positions - periods
        )
        match_lengths = left_lengths + forward_lce.lengths(
            positions, positions + periods
        )
        spacing = _probe_spacing(periods, min_words)
        # Emit each run only from its first probe to avoid duplicates.
        is_first_probe = (match_lengths >= spacing) & (left_lengths < spacing)
        candidates.append(
            np.array([positions - left_lengths, match_lengths + periods, periods])[
                :, is_first_probe
            ]
        )

    # Keep the smallest period. A run also matches at its multiples, and no others (Fine and Wilf).
    runs = np.hstack(candidates)
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    runs[0] -= np.searchsorted(offsets + sentinel_ids, runs[0])
    return runs[:, np.lexsort(runs[[2, 0]])]


def _probe_spacing(periods: np.ndarray, min_words: int) -> np.ndarray:
    """Return, for each period, how many consecutive words must recur one period later in a run."""
    return np.maximum(periods, min_words - periods)


def _matching_probes(
    symbols: np.ndarray, sentinel_positions: np.ndarray, min_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of probe positions and periods whose word recurs one period later."""
    sizes = np.diff(sentinel_positions) - 1
    n_periods = sizes // 2 * (sizes >= min_words)
    periods = concat_ranges(np.ones_like(sizes), n_periods)
    spacing = _probe_spacing(periods, min_words)
    n_probes = (np.repeat(sizes, n_periods) - periods) // spacing
    first_positions = np.repeat(sentinel_positions[:-1], n_periods) + spacing
    for batch in bounded_slices(n_probes, _PROBES_PER_BLOCK):
        last_positions = first_positions[batch] + (n_probes[batch] - 1) * spacing[batch]
        steps = np.repeat(spacing[batch], n_probes[batch])
        steps[lengths_to_offsets(n_probes[batch])[:-1]] = first_positions[
            batch
        ] - np.append(0, last_positions[:-1])
        positions = steps.cumsum()
        probe_periods = np.repeat(periods[batch], n_probes[batch])
        match_idx = np.flatnonzero(
            symbols[positions] == symbols[positions + probe_periods]
        )
        yield positions[match_idx], probe_periods[match_idx]


def _split_words(texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat word array and each text's offset in it."""
    tokens = pc.ascii_split_whitespace(texts.strings)
    nonempty_idx = np.flatnonzero(pc.binary_length(tokens.values).to_numpy())
    return tokens.values.take(nonempty_idx), np.searchsorted(
        nonempty_idx, tokens.offsets
    )

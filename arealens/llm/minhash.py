"""Shingle sets and MinHash LSH bands using one-permutation hashing.

Each shingle is hashed once. The hash range is split into equal-width bins, and the signature stores
the minimum hash in each. An empty bin takes the value of the first non-empty bin in its fixed probe
sequence (optimal densification; Shrivastava, 2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from arealens.llm.arrays import (
    matrix_to_list_array,
    mix64,
    lengths_to_offsets,
    to_list_array,
)
from arealens.llm.texts import TextBatch, map_texts

# Bitmap size in 64-bit words, enough to distinguish sets of up to about 2,000 shingles.
BITMAP_WORDS = 16


@dataclass(frozen=True)
class MinHash:
    """Shingling and banding for MinHash locality-sensitive hashing (LSH).

    Two sets with Jaccard similarity s share no band with probability (1 - s ** band_rows) ** bands.
    With the defaults, this false negative rate is 5e-6 at s = 0.8 and 6e-9 at s = 0.85.
    """

    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 6

    def with_shingles(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add each text's full shingle set (``shingles``) and its parity ``bitmap``."""

        def compute_shingles(texts: TextBatch) -> dict:
            sets = shingle_sets(texts, self.shingle_words)
            offsets = lengths_to_offsets([len(shingles) for shingles in sets])
            return {
                "shingles": to_list_array(np.concatenate(sets).view(np.int64), offsets),
                "bitmap": matrix_to_list_array(
                    np.array([parity_bitmap(s) for s in sets])
                ),
            }

        return map_texts(
            docs, text_col, compute_shingles, "shingles array<long>, bitmap array<long>"
        )

    def with_sketch(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``n_shingles``, a 128-bit ``fingerprint`` of the set, and one LSH bucket per band."""
        probes = probe_sequences(self.bands * self.band_rows)
        probe_ranks = np.ascontiguousarray(np.argsort(probes).T, np.uint16)

        def compute_sketches(texts: TextBatch) -> dict:
            sets = shingle_sets(texts, self.shingle_words)
            signatures = np.array(
                [compute_signature(s, probes, probe_ranks) for s in sets]
            )
            bin_hashes = mix64(
                signatures + mix64(np.arange(len(probes), dtype=np.uint64))
            )
            buckets = bin_hashes.reshape(len(sets), self.bands, self.band_rows).sum(
                axis=2
            )
            return {
                "n_shingles": np.array([len(shingles) for shingles in sets]),
                "fingerprint": pa.array(
                    [blake2b(s, digest_size=16).digest() for s in sets]
                ),
                "buckets": matrix_to_list_array(buckets.view(np.int64)),
            }

        schema = "n_shingles long, fingerprint binary, buckets array<long>"
        return map_texts(docs, text_col, compute_sketches, schema)


def shingle_sets(texts: TextBatch, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word n-grams of length ``size``.

    ASCII letters are lowercased first. A text with fewer than ``size`` words becomes a single
    shingle, and a text with no words produces an empty set.
    """
    words = TextBatch(pc.ascii_lower(texts.strings)).words()
    starts, hashes = words.ngrams(size)
    sets = []
    for row, shingles in enumerate(
        np.split(hashes, np.searchsorted(starts, words.offsets[1:-1]))
    ):
        word_hashes = words.hashes[words.offsets[row] : words.offsets[row + 1]]
        if len(shingles):
            shingles.sort()
            shingles = shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
        elif len(word_hashes):
            shingles = np.frombuffer(
                blake2b(word_hashes, digest_size=8).digest(), np.uint64
            )
        sets.append(shingles)
    return sets


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a fixed-size bitmap in which each shingle toggles one bit (Sandes et al., 2020).

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    n_bits = 64 * BITMAP_WORDS
    flip_counts = np.bincount((shingles % n_bits).astype(np.intp), minlength=n_bits)
    return np.packbits(flip_counts & 1).view(np.int64)


def probe_sequences(n_bins: int) -> np.ndarray:
    """Return each bin's probe sequence. Row i lists bin i, then the other bins in hash order."""
    priority = mix64(np.arange(n_bins * n_bins, dtype=np.uint64)).reshape(
        n_bins, n_bins
    )
    np.fill_diagonal(priority, 0)
    return np.argsort(priority)


def compute_signature(
    shingles: np.ndarray, probes: np.ndarray, probe_ranks: np.ndarray
) -> np.ndarray:
    """Compute the densified MinHash signature of a sorted shingle set.

    ``probe_ranks[j, i]`` is the position of bin j in the probe sequence of bin i.
    """
    bins = np.arange(len(probes), dtype=np.uint64)
    if not len(shingles):
        return np.zeros_like(bins)
    bin_starts = np.searchsorted(shingles, bins * np.uint64((2**64 - 1) // len(bins)))
    non_empty = bin_starts < np.append(bin_starts[1:], len(shingles))
    return shingles[bin_starts[probes[bins, probe_ranks[non_empty].min(axis=0)]]]

"""Longest common extension queries using a difference cover (Burkhardt and Kärkkäinen, 2003).

Every residue is the difference of two cover elements, so any two positions can be shifted by the
same small offset onto sampled positions. Only the sampled suffixes are sorted. The longest common
prefix (LCP) of two of them is a range minimum query over the LCP array between their ranks.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A perfect difference set: each nonzero residue is the difference of exactly one pair of elements.
COVER_MODULUS = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)


class LongestCommonExtensionIndex:
    """Index for vectorized longest common extension queries over pairs of positions.

    ``symbols`` must be 32-bit integers ending in a unique sentinel.
    """

    def __init__(self, symbols: np.ndarray):
        self._symbols = np.concatenate(
            [symbols, np.full(COVER_MODULUS, symbols[-1])], dtype=np.int32
        )
        samples = (
            np.arange(0, len(symbols), COVER_MODULUS)[:, None] + DIFFERENCE_COVER
        ).ravel()
        self._samples = samples[samples < len(symbols)]
        cover = np.array(DIFFERENCE_COVER)
        self._meeting = np.zeros(COVER_MODULUS, np.int64)
        self._meeting[(cover - cover[:, None]) % COVER_MODULUS] = cover[:, None]

    def lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of the suffixes at each pair of distinct positions."""
        shifts = (self._meeting[(right - left) % COVER_MODULUS] - left) % COVER_MODULUS
        lengths = self._compare(left, right, shifts)
        aligned = np.flatnonzero(lengths == shifts)
        if len(aligned):
            sample_indices = (
                _sample_index((side + shifts)[aligned]) for side in (left, right)
            )
            lengths[aligned] += self._between_samples(*sample_indices)
        return lengths

    def _compare(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Count matching symbols for each pair, stopping at the first mismatch or at ``limits``."""
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limits)
        for step in range(1, COVER_MODULUS + 1):
            shifted = self._symbols[step - 1 :]
            active = active[shifted[left[active]] == shifted[right[active]]]
            lengths[active] = step
            active = active[limits[active] > step]
        return lengths

    def _between_samples(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks, minima = self._sparse_table
        low = np.minimum(ranks[left], ranks[right])
        high = np.maximum(ranks[left], ranks[right])
        level = np.frexp(high - low)[1] - 1
        return np.minimum(minima[level, low], minima[level, high - (1 << level)])

    @cached_property
    def _sparse_table(self) -> tuple[np.ndarray, np.ndarray]:
        """The sampled suffix ranks and a sparse table for range minimum queries.

        Row k holds the minimum of each window of 2**k entries in the LCP array.
        """
        *prefix_ranks, ranks = self._doubled_ranks()
        order = np.argsort(ranks)
        left, right = order[:-1].copy(), order[1:].copy()
        for level, level_ranks in reversed(list(enumerate(prefix_ranks))):
            jumps = (level_ranks[left] == level_ranks[right]) * (
                len(DIFFERENCE_COVER) << level
            )
            left += jumps
            right += jumps
        left = self._samples[left]
        right = self._samples[right]
        tail_lengths = self._compare(left, right, np.full(len(left), COVER_MODULUS))

        minima = np.zeros((len(left).bit_length(), len(left)), np.int32)
        minima[0] = left - self._samples[order[:-1]] + tail_lengths
        for level in range(1, len(minima)):
            prev_minima = minima[level - 1]
            half = 1 << level - 1
            minima[level, :-half] = np.minimum(prev_minima[:-half], prev_minima[half:])
        return ranks, minima

    def _doubled_ranks(self) -> list[np.ndarray]:
        """Rank the sampled suffixes by prefix doubling until all ranks are unique.

        Level k ranks by the first ``COVER_MODULUS * 2**k`` symbols. Shifting a sample by a multiple
        of the modulus gives another sample, so unsampled suffixes never need to be ranked.
        """
        prefixes = sliding_window_view(self._symbols, COVER_MODULUS)[self._samples]
        keys = prefixes.view(f"S{prefixes.itemsize * COVER_MODULUS}").ravel()
        levels = []
        while True:
            unique_keys, ranks = np.unique(keys, return_inverse=True)
            stride = len(DIFFERENCE_COVER) << len(levels)
            levels.append(ranks.astype(np.int32))
            if len(unique_keys) == len(ranks):
                return levels
            keys = ranks * len(ranks)
            keys[:-stride] += ranks[stride:]


def _sample_index(positions: np.ndarray) -> np.ndarray:
    periods, residues = np.divmod(positions, COVER_MODULUS)
    return periods * len(DIFFERENCE_COVER) + np.searchsorted(DIFFERENCE_COVER, residues)

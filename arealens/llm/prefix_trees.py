"""Task-local operations on an LSH forest: hashing, leaf splitting and prefix range lookups.

A hash string is a tree index followed by random hyperplane sign bits. All trees therefore sort as
one integer array, in which rows that share a prefix form a contiguous range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HASH_BITS = 56
MAX_TREES = 127

# Approximate limit on the number of products held in memory at once.
_BLOCK_CELLS = 1 << 20
# Per-component bound on the rounding error of a cosine, regardless of summation order.
_ROUNDING_EPSILON = 2.0**-50


def hash_strings(points: np.ndarray, n_trees: int, seed: int) -> np.ndarray:
    """Return each point's hash string in each tree. Points must lie in the unit ball.

    An extra coordinate maps the points onto a sphere, where a larger inner product with a unit
    vector means a smaller angle (Neyshabur and Srebro, 2015).
    """
    extra_coord = np.sqrt(np.maximum(1 - np.square(points).sum(axis=1), 0))
    points = np.column_stack([points, extra_coord])
    planes = np.random.default_rng(seed).standard_normal(
        (n_trees, points.shape[1], HASH_BITS)
    )
    hashes = np.empty((len(points), n_trees, 8), np.uint8)
    for tree in range(n_trees):
        hashes[:, tree, 0] = tree
        hashes[:, tree, 1:] = np.packbits(points @ planes[tree] > 0, axis=1)
    return hashes.view(">i8")[:, :, 0].astype(np.int64)


def leaf_starts(sample: np.ndarray, n_trees: int, capacity: float) -> np.ndarray:
    """Return each leaf's lower bound, splitting prefixes with over ``capacity`` sampled hashes."""
    sample = np.unique(sample)
    nodes = np.arange(n_trees, dtype=np.int64) << HASH_BITS
    starts = [nodes]
    for depth in range(HASH_BITS):
        low, high = prefix_ranges(sample, nodes, depth)
        nodes_to_split = nodes[high - low > capacity]
        starts.append(nodes_to_split + (1 << HASH_BITS - depth - 1))
        nodes = np.concatenate([nodes_to_split, starts[-1]])
    return np.sort(np.concatenate(starts))


def prefix_ranges(
    sorted_hashes: np.ndarray, hashes: np.ndarray, depths: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the entries that share a ``depths``-bit prefix with each hash."""
    suffix_bits = HASH_BITS - np.asarray(depths, np.int64)
    prefixes = hashes >> suffix_bits << suffix_bits
    return np.searchsorted(sorted_hashes, prefixes), np.searchsorted(
        sorted_hashes, prefixes + (1 << suffix_bits)
    )


def longest_prefixes(
    sorted_hashes: np.ndarray, hashes: np.ndarray, min_entries: int
) -> np.ndarray:
    """Return the longest prefix length each hash shares with at least ``min_entries`` entries.

    The length is 0 if the tree has too few entries.
    """
    depths = np.zeros(len(hashes), np.int32)
    for power in reversed(range(HASH_BITS.bit_length())):
        candidate_depths = np.minimum(depths + (1 << power), HASH_BITS)
        low, high = prefix_ranges(sorted_hashes, hashes, candidate_depths)
        depths = np.where(high - low >= min_entries, candidate_depths, depths)
    return depths


def batch_by_range(
    low: np.ndarray, high: np.ndarray
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield bounded batches of queries that share a range, skipping empty ranges."""
    order = np.lexsort([high, low])
    is_boundary = (np.diff(low[order]) != 0) | (np.diff(high[order]) != 0)
    for group in np.split(order, np.flatnonzero(is_boundary) + 1):
        start, stop = low[group[0]], high[group[0]]
        if start < stop:
            batch_size = _BLOCK_CELLS // (stop - start) + 1
            for offset in range(0, len(group), batch_size):
                yield group[offset : offset + batch_size], slice(start, stop)


def best_products(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, id and score of each query's top ``k`` rows, excluding self-matches.

    One matrix multiplication selects the candidates. Their scores are then summed from left to
    right, so a pair gets the same score in every tree and on every machine.
    """
    not_self = query_ids[:, None] != ids
    products = np.where(not_self, queries @ vectors.T, -np.inf)
    kth = max(len(ids) - k, 0)
    scale = np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    cutoffs = (
        np.partition(products, kth)[:, kth]
        - _ROUNDING_EPSILON * vectors.shape[1] * scale
    )
    query_idx, row_idx = np.nonzero(not_self & (products >= cutoffs[:, None]))
    batches = np.array_split(
        np.arange(len(row_idx)), len(row_idx) * vectors.shape[1] // _BLOCK_CELLS + 1
    )
    scores = np.empty(len(row_idx))
    for batch in batches:
        scores[batch] = np.cumsum(
            queries[query_idx[batch]] * vectors[row_idx[batch]], axis=1
        )[:, -1]
    order = np.lexsort([ids[row_idx], -scores, query_idx])
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return query_idx[top_k], ids[row_idx[top_k]], scores[top_k]

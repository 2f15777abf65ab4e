"""Exact top-k inner-product search over rows sorted by pivot and by distance to that pivot.

Each contiguous block of rows forms an annulus around its pivot. The triangle inequality gives a
lower bound on a query's distance to those rows, and hence an upper bound on their scores. Each
query scans annuli in descending bound order and stops when the bound is below its k-th best score.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from arealens.llm.arrays import concat_ranges

ANNULUS_ROWS = 512

# Sentinel score and id for an empty top-k slot. Any real row ranks higher.
NO_SCORE, NO_ID = -(2**63), 2**63 - 1

# Tolerances, relative to the norms, that cover rounding error in distances and bounds.
_DISTANCE_SLACK, _BOUND_SLACK = 1e-5, 1e-10
_BATCH_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class AnnulusBounds:
    """Per-annulus pruning statistics: pivot, inner and outer radii, maximum norm and minimum id."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    norm: np.ndarray
    least_id: np.ndarray

    def bounds(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return an upper bound on the row scores for each (query, annulus) pair.

        Scaled to the annulus's maximum norm N, the query is at least ``gap`` away from every row,
        so a row's projection onto the query is at most N - gap^2 / (2N). It is also at most the
        pivot's projection plus the outer radius.
        """
        pivot_ids, inverse = np.unique(self.pivot, return_inverse=True)
        query_norms = row_norms(queries)[:, None]
        projection = ((queries / np.maximum(query_norms, 1)) @ pivots[pivot_ids].T)[
            :, inverse
        ]
        pivot_norm = row_norms(pivots[pivot_ids])[inverse]
        scale = self.norm + pivot_norm
        distance = np.sqrt(
            np.maximum(self.norm**2 + pivot_norm**2 - 2 * self.norm * projection, 0)
        )
        gap = (
            np.maximum(distance - self.outer, self.inner - distance)
            - _DISTANCE_SLACK * scale
        )
        sphere_bound = self.norm - gap.clip(0) ** 2 / (2 * np.maximum(self.norm, 1))
        max_projection = np.minimum(
            sphere_bound * (self.norm > 0), projection + self.outer
        )
        return np.maximum(
            query_norms * (max_projection + _BOUND_SLACK * scale), NO_SCORE
        )


def can_outrank(
    bounds: np.ndarray, min_ids: np.ndarray, kth_score: np.ndarray, kth_id: np.ndarray
) -> np.ndarray:
    """Check whether rows with scores up to ``bounds`` could outrank the k-th result.

    Scores are integers and ties go to the smaller id, so larger ids must score at least 1 higher.
    """
    return bounds >= kth_score.astype(float) + (min_ids > kth_id)


def row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row of a matrix."""
    return np.linalg.norm(vectors, axis=1)


class TopKResults:
    """Running top-k results per query. Every slot is initialized to the threshold score and id."""

    def __init__(self, scores: np.ndarray, ids: np.ndarray, k: int):
        self.scores, self.ids = (
            np.repeat(x[:, None], k, axis=1) for x in (scores, ids)
        )
        self.found = np.zeros(len(scores), np.int64)

    def offer(
        self,
        query_indices: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        query_ids: np.ndarray,
    ) -> None:
        """Merge candidate ``ids`` and ``scores`` into the queries' top-k, excluding self-matches."""
        k = self.ids.shape[1]
        query, row = np.nonzero(
            scores >= self.scores[query_indices, -1:].astype(scores.dtype)
        )
        scores = scores[query, row].astype(np.int64)
        ids = ids[row]
        query = query_indices[query]
        is_better = (scores > self.scores[query, -1]) | (ids < self.ids[query, -1])
        is_better &= (scores >= self.scores[query, -1]) & (ids != query_ids[query])
        updated, added_counts = np.unique(query[is_better], return_counts=True)
        query = np.concatenate([np.repeat(updated, k), query[is_better]])
        scores = np.concatenate([self.scores[updated].ravel(), scores[is_better]])
        ids = np.concatenate([self.ids[updated].ravel(), ids[is_better]])
        group_starts = np.cumsum(added_counts + k) - added_counts - k
        top_indices = np.lexsort([ids, ~scores, query])[
            group_starts[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = scores[top_indices], ids[top_indices]
        self.found[updated] = np.minimum(self.found[updated] + added_counts, k)


class Shard:
    """One task's rows, split into annuli. ``scored`` counts the inner products computed."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        pivot: np.ndarray,
        distances: np.ndarray,
    ):
        order = np.lexsort([ids, distances, pivot])
        self.ids, self.vectors, pivot, distances = (
            x[order] for x in (ids, vectors, pivot, distances)
        )
        sizes = np.unique(pivot, return_counts=True)[1]
        starts = np.flatnonzero(
            concat_ranges(np.zeros_like(sizes), sizes) % ANNULUS_ROWS == 0
        )
        self._rows = [slice(*endpoints) for endpoints in pairwise([*starts, len(ids)])]
        self.annuli = AnnulusBounds(
            pivot[starts],
            distances[starts],
            np.maximum.reduceat(distances, starts),
            np.maximum.reduceat(row_norms(self.vectors), starts),
            np.minimum.reduceat(self.ids, starts),
        )
        self.scored = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        pivots: np.ndarray,
        top_k: TopKResults,
    ) -> None:
        """Update ``top_k`` in place until no remaining row in this shard can improve it.

        Annuli are scanned in growing batches, so queries that scan the same annulus share one
        matrix multiplication.
        """
        bounds = self.annuli.bounds(queries, pivots)
        query_norms = row_norms(queries)
        annulus_ranks = np.argsort(np.argsort(-bounds, axis=1), axis=1)
        rank_limit = 0
        while True:
            scan_mask = can_outrank(
                bounds, self.annuli.least_id, top_k.scores[:, -1:], top_k.ids[:, -1:]
            )
            scan_mask &= annulus_ranks >= rank_limit
            if not scan_mask.any():
                return
            rank_limit = max(_BATCH_GROWTH_FACTOR * rank_limit, 1)
            scan_mask &= annulus_ranks < rank_limit
            for annulus in np.flatnonzero(scan_mask.any(axis=0)):
                query_indices = np.flatnonzero(scan_mask[:, annulus])
                rows = self._rows[annulus]
                max_magnitude = (
                    query_norms[query_indices].max() * self.annuli.norm[annulus]
                )
                scores = _exact_inner_products(
                    queries[query_indices], self.vectors[rows], max_magnitude
                )
                top_k.offer(query_indices, scores, self.ids[rows], query_ids)
                self.scored += scores.size


def _exact_inner_products(
    queries: np.ndarray, vectors: np.ndarray, max_magnitude: float
) -> np.ndarray:
    """Compute inner products in the fastest dtype with exact sums up to ``max_magnitude``."""
    for dtype in (np.float32, np.float64):
        if max_magnitude < 2.0 ** np.finfo(dtype).nmant:
            return queries.astype(dtype) @ vectors.astype(dtype).T
    products = queries.astype(object) @ vectors.astype(object).T
    return products.clip(NO_SCORE + 1, 2**63 - 1).astype(np.int64)

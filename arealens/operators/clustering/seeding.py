"""K-means initialisation using weighted k-means++ on the grid cells of one group."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from arealens.operators.clustering.grid import read_cells

SEED_SCHEMA = "k int, n_distinct bigint, means array<array<double>>"

# Each restart runs a few iterations, and only the best one is run to completion.
N_RESTARTS = 5
TRIAL_ITERATIONS = 8
MAX_CELL_ITERATIONS = 300


def seed_centres(counts: Sequence[int], seed: int, cells: pa.Table) -> Iterator[dict]:
    """Yield sorted initial centres for each k in ``counts``, or for the cells' ``k`` if set."""
    cells, points, weights = read_cells(cells)
    n_distinct = len(points) if cells["exact"][0].as_py() else None
    k_override = cells["k"][0].as_py() if "k" in cells.column_names else None
    for k in [k_override] if k_override else counts:
        if n_distinct is not None and n_distinct < k:
            continue
        rng = np.random.default_rng([seed, k])
        trials = [
            _run_lloyd_iterations(
                points,
                weights,
                _kmeans_plus_plus_init(points, weights, k, rng),
                TRIAL_ITERATIONS,
            )
            for _ in range(N_RESTARTS)
        ]
        _, best_centres = min(trials, key=lambda trial: np.float32(trial[0]))
        _, centres = _run_lloyd_iterations(
            points, weights, best_centres, MAX_CELL_ITERATIONS
        )
        yield {
            "k": k,
            "n_distinct": n_distinct,
            "means": sorted(centres.round(10).tolist()),
        }


def _kmeans_plus_plus_init(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample up to ``k`` distinct centres, favouring points far from those already selected."""
    centres = []
    sampling_weights = weights
    min_sq_distances = np.inf
    while len(centres) < k and sampling_weights.any():
        cumulative = sampling_weights.cumsum()
        centres.append(
            points[cumulative.searchsorted(rng.random() * cumulative[-1], side="right")]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - centres[-1]) ** 2).sum(axis=1)
        )
        sampling_weights = weights * min_sq_distances
    return np.array(centres)


def _run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray, max_iterations: int
) -> tuple[float, np.ndarray]:
    """Run weighted Lloyd iterations and return the inertia and the centres."""
    labels = None
    for _ in range(max_iterations):
        scores = (centres**2).sum(axis=1) - 2 * points @ centres.T
        previous_labels = labels
        labels = scores.argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        member_weights = (labels == np.arange(len(centres))[:, None]) * weights
        sizes = member_weights.sum(axis=1, keepdims=True)
        centres = np.where(sizes > 0, member_weights @ points / sizes.clip(1), centres)
    return weights @ ((points - centres[labels]) ** 2).sum(axis=1), centres

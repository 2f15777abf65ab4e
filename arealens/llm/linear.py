"""Sparse feature hashing and logistic regression on a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from arealens.llm.arrays import (
    GOLDEN_GAMMA,
    bounded_slices,
    from_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    to_list_array,
)

SPARSE_SCHEMA = "indices array<int>, values array<float>"

_BLOCK_ENTRIES = 1 << 19
_FILTER_MASK = (1 << 20) - 1
_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix with ``width`` columns."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_hashes(
        cls, row_ids: np.ndarray, hashes: np.ndarray, n_rows: int, bits: int
    ) -> SparseRows:
        """Build a count matrix by mapping each row's 64-bit ``hashes`` to ``2 ** bits`` columns."""
        dtype = np.min_scalar_type(n_rows << bits)
        keys = row_ids.astype(dtype) << bits | (
            hashes * GOLDEN_GAMMA >> 64 - bits
        ).astype(dtype)
        keys, counts = np.unique(keys, return_counts=True)
        offsets = np.searchsorted(keys, np.arange(n_rows + 1, dtype=dtype) << bits)
        indices = (keys & (1 << bits) - 1).astype(np.int32)
        return cls(offsets, indices, counts.astype(np.float32), 1 << bits)

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> SparseRows:
        """Convert a dense matrix to CSR format."""
        n_rows, width = matrix.shape
        indices = np.tile(np.arange(width, dtype=np.int32), n_rows)
        return cls(np.arange(n_rows + 1) * width, indices, matrix.ravel(), width)

    @classmethod
    def of_table(cls, table: pa.Table, width: int) -> SparseRows:
        """Build a matrix from an Arrow table with the ``SPARSE_SCHEMA`` columns."""
        indices, offsets = from_list_array(table["indices"])
        return cls(offsets, indices, from_list_array(table["values"])[0], width)

    @classmethod
    def side_by_side(cls, *parts: SparseRows) -> SparseRows:
        """Horizontally stack matrices with the same number of rows."""
        offsets = sum(part.offsets for part in parts)
        indices = np.empty(offsets[-1], np.int32)
        values = np.empty(offsets[-1], np.float32)
        starts, width = offsets[:-1], 0
        for part in parts:
            positions = concat_ranges(starts, part.lengths)
            indices[positions], values[positions] = part.indices + width, part.values
            starts = starts + part.lengths
            width = width + part.width
        return cls(offsets, indices, values, width)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __add__(self, other: SparseRows) -> SparseRows:
        keys = [
            offsets_to_row_indices(part.offsets) * self.width + part.indices
            for part in (self, other)
        ]
        keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(inverse, np.concatenate([self.values, other.values]))
        offsets = np.searchsorted(keys, np.arange(len(self) + 1) * self.width)
        indices = (keys % self.width).astype(np.int32)
        return SparseRows(offsets, indices, sums.astype(np.float32), self.width)

    @property
    def lengths(self) -> np.ndarray:
        """The number of entries in each row."""
        return np.diff(self.offsets)

    def to_columns(self) -> dict[str, pa.Array]:
        """Return Arrow arrays matching ``SPARSE_SCHEMA``."""
        return {
            "indices": to_list_array(self.indices, self.offsets),
            "values": to_list_array(self.values, self.offsets),
        }

    def select(self, columns: np.ndarray) -> SparseRows:
        """Select ``columns``, which must be in ascending order, and reindex them from 0."""
        prefilter = np.zeros(_FILTER_MASK + 1, bool)
        prefilter[columns & _FILTER_MASK] = True
        is_candidate = np.empty(len(self.indices), bool)
        for _, entries in self._blocks():
            is_candidate[entries] = prefilter[self.indices[entries] & _FILTER_MASK]
        selected = np.flatnonzero(is_candidate)
        selected = selected[np.isin(self.indices[selected], columns, kind="sort")]
        offsets = np.searchsorted(selected, self.offsets)
        indices = np.searchsorted(columns, self.indices[selected])
        return SparseRows(offsets, indices, self.values[selected], len(columns))

    def compacted(self) -> tuple[np.ndarray, SparseRows]:
        """Return the sorted indices of non-empty columns and a matrix of only those columns."""
        used_columns = np.empty(0, np.int32)
        indices = np.empty_like(self.indices)
        for _, entries in self._blocks():
            used_columns = np.union1d(used_columns, self.indices[entries])
        for _, entries in self._blocks():
            indices[entries] = np.searchsorted(used_columns, self.indices[entries])
        return used_columns, SparseRows(
            self.offsets, indices, self.values, len(used_columns)
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product with ``weights``, which has one value per column."""
        products = np.zeros(len(self))
        lengths = self.lengths
        for rows, entries in self._blocks():
            terms = weights.take(self.indices[entries]) * self.values[entries]
            products[rows] = row_sums(terms, lengths_to_offsets(lengths[rows]))
        return products

    def column_sums(
        self, row_weights: np.ndarray, presence: bool = False
    ) -> np.ndarray:
        """Return weighted column sums. If ``presence`` is set, treat every stored entry as 1."""
        sums, lengths = np.zeros(self.width), self.lengths
        for rows, entries in self._blocks():
            terms = np.repeat(row_weights[rows], lengths[rows])
            terms = terms if presence else terms * self.values[entries]
            sums += np.bincount(self.indices[entries], terms, self.width)
        return sums

    def _blocks(self) -> Iterator[tuple[slice, slice]]:
        for rows in bounded_slices(self.lengths, _BLOCK_ENTRIES):
            yield rows, slice(self.offsets[rows.start], self.offsets[rows.stop])


@dataclass(frozen=True)
class LinearModel:
    """A linear model that predicts log-odds."""

    weights: np.ndarray
    bias: float

    def margins(self, features: SparseRows | np.ndarray) -> np.ndarray:
        """Return the log-odds for each row."""
        return features.dot(self.weights) + self.bias


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: SparseRows, targets: np.ndarray, row_weights: np.ndarray, penalty: float
) -> LinearModel:
    """Fit L2-regularized logistic regression.

    Minimizes the weighted log loss plus ``penalty * ||weights||^2 / 2``. Rows with zero weight are
    ignored. A pseudo-observation with no features and target 1/2 keeps the bias finite when only
    one class is present, and makes it 0 for empty input.
    """

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        margins = features.dot(weights) + bias
        errors = row_weights * (sigmoid(margins) - targets)
        loss = row_weights @ (np.logaddexp(0, margins) - targets * margins)
        loss += np.logaddexp(0, bias) - bias / 2 + penalty * (weights @ weights) / 2
        weight_gradient = features.column_sums(errors) + penalty * weights
        return loss, np.append(weight_gradient, errors.sum() + sigmoid(bias) - 0.5)

    params = _minimise_lbfgs(objective, np.zeros(features.width + 1))
    return LinearModel(params[:-1], float(params[-1]))


def calibrate(
    model: LinearModel,
    features: SparseRows,
    targets: np.ndarray,
    row_weights: np.ndarray,
) -> LinearModel:
    """Calibrate ``model`` on held-out data using Platt scaling (Platt, 1999)."""
    positives, negatives = (
        np.count_nonzero(row_weights[targets == label]) for label in (1, 0)
    )
    soft_targets = np.where(
        targets == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    margins = SparseRows.of_matrix(model.margins(features)[:, None])
    calibrator = fit_logistic(margins, soft_targets, row_weights, penalty=1e-3)
    slope = calibrator.weights[0]
    return LinearModel(slope * model.weights, slope * model.bias + calibrator.bias)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimize a positive convex loss with L-BFGS.

    Stops when the predicted relative decrease in loss is at most ``tolerance``.
    """
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    while True:
        step = -_lbfgs_direction(gradient, history)
        if not -(gradient @ step) > tolerance * loss * bool(history):
            return params
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if not step @ grad_delta > 0:
            return params
        history.append((step, grad_delta))


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction

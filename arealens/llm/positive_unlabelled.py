"""Positive-unlabelled (PU) learning of a linear model, with any number of unlabelled rows.

Unlabelled rows are a mixture of both classes. Given an estimate of the class prior, the negative
risk can be derived from the risks on the mixture and on the positives. The model minimises this
unbiased risk estimate with a non-negativity correction (Kiryo et al., 2017).

The unlabelled rows are only accessed through sums, so they can stay in Spark. Each sum then costs
a full pass, so the optimiser uses damped Newton steps and evaluates several step sizes at once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

from arealens.llm.linear import LinearModel, sigmoid
from arealens.runtime.iteration import ConvergenceError

# The optimiser has converged once no step reduces the risk by more than this.
TOLERANCE = 1e-6
MAX_ITERATIONS = 200

_DAMPING_FACTORS = 4.0 ** np.arange(-9, 1, 1.5)
_PRIOR_CONFIDENCE_DELTA = 0.1

# Takes a function that sums a statistic over a batch of rows, and returns its mean over all rows.
AverageFn = Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]


class FitResult(NamedTuple):
    """The fitted model, the class prior, and each optimisation's solution for warm starts."""

    linear: LinearModel
    prior: float
    points: np.ndarray


def make_average_fn(rows: np.ndarray) -> AverageFn:
    """Return an ``AverageFn`` over in-memory rows."""
    return lambda sum_fn: sum_fn(rows) / max(len(rows), 1)


def fit(
    positive: np.ndarray,
    unlabelled: AverageFn,
    prior: float | None,
    penalty: float,
    warm_start: FitResult | None = None,
) -> FitResult:
    """Minimise the non-negative risk under the sigmoid loss. ``prior`` is estimated unless given."""
    mean, mean_sq = np.split(
        unlabelled(lambda rows: np.hstack([rows, rows**2]).sum(axis=0)), 2
    )
    scale = np.sqrt(np.maximum(mean_sq - mean**2, 0)) + 0.05

    def standardize(average_fn: AverageFn, fold: int | None = None) -> AverageFn:
        """Wrap ``average_fn`` to standardize rows, add an intercept and optionally select a fold.

        Identical rows fall in the same fold in both datasets. There are two folds, so a fold's
        sums are doubled to estimate those of the full dataset.
        """

        def sum_standardized(sum_fn: Callable, rows: np.ndarray) -> np.ndarray:
            if fold is not None:
                rows = rows[(rows.sum(axis=1) * 1e4 % 2).astype(int) == fold]
            sums = sum_fn(np.column_stack([(rows - mean) / scale, np.ones(len(rows))]))
            return sums if fold is None else 2 * sums

        return lambda sum_fn: average_fn(partial(sum_standardized, sum_fn))

    average_fns = make_average_fn(positive), unlabelled
    folds = [
        [standardize(average_fn, fold) for average_fn in average_fns] for fold in (0, 1)
    ]
    points = warm_start.points.copy() if warm_start else np.zeros((3, len(mean) + 1))
    ridge = 20 / max(len(positive), 20)
    for fold, fold_fns in enumerate(folds):
        points[fold] = _minimise_risk(
            partial(_balanced_logistic_loss, *fold_fns), points[fold], ridge
        )
    if prior is None:
        prior = _estimate_prior(folds, points[1::-1], len(positive))
    initial = points[2] if warm_start else points[:2].mean(axis=0)
    points[2] = _minimise_risk(
        partial(_class_risks, *map(standardize, average_fns), prior), initial, penalty
    )
    weights = points[2, :-1] / scale
    return FitResult(
        LinearModel(weights, float(points[2, -1] - mean @ weights)), prior, points
    )


def _estimate_prior(
    folds: list[list[AverageFn]], points: np.ndarray, n_positive: int
) -> float:
    """Estimate the class prior by best bin estimation (Garg et al., 2021).

    Each fold is scored by the model fitted on the other. Above a threshold that no negative
    reaches, the fraction of unlabelled rows is the prior times the fraction of positive rows. The
    chosen threshold minimises the upper confidence bound of that ratio.
    """

    def count_above(point: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.histogram(sigmoid(-rows @ point), 4_096, (0, 1))[0].cumsum()

    positive_tail, unlabelled_tail = (
        sum(
            fold[dataset](partial(count_above, point))
            for fold, point in zip(folds, points)
        )
        / 2
        for dataset in (0, 1)
    )
    error_bound = np.sqrt(2 * np.log(4 / _PRIOR_CONFIDENCE_DELTA) / n_positive)
    best_bin = np.argmax(positive_tail / (unlabelled_tail + error_bound))
    return float(min(unlabelled_tail[best_bin] / positive_tail[best_bin], 1))


def _balanced_logistic_loss(
    positive: AverageFn, unlabelled: AverageFn, points: np.ndarray
) -> np.ndarray:
    """Return the positive-versus-unlabelled logistic loss, weighting both datasets equally."""
    loss = positive(partial(_sums, _logistic_loss, -1, points))
    loss += unlabelled(partial(_sums, _logistic_loss, 1, points))
    return np.array([loss, 0 * loss])


def _class_risks(
    positive: AverageFn, unlabelled: AverageFn, prior: float, points: np.ndarray
) -> np.ndarray:
    """Return the false negative and false positive risks."""
    true_pos = prior * positive(partial(_sums, _sigmoid_loss, 1, points))
    false_neg = prior * positive(partial(_sums, _sigmoid_loss, -1, points))
    return np.array(
        [false_neg, unlabelled(partial(_sums, _sigmoid_loss, 1, points)) - true_pos]
    )


def _logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, ...]:
    return np.logaddexp(0, margins), *_sigmoid_loss(margins)[:2]


def _sigmoid_loss(margins: np.ndarray) -> tuple[np.ndarray, ...]:
    loss = sigmoid(margins)
    return loss, loss * (1 - loss), loss * (1 - loss) * (1 - 2 * loss)


def _sums(
    loss: Callable, sign: int, points: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Concatenate the summed loss, gradient and Hessian for each parameter vector in ``points``."""
    sums = []
    for value, slope, curvature in zip(*loss(sign * points @ rows.T)):
        sums += [
            [value.sum()],
            sign * slope @ rows,
            ((rows.T * curvature) @ rows).ravel(),
        ]
    return np.concatenate(sums)


def _minimise_risk(risk_fn: Callable, point: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise the first risk term, plus the second clipped at 0, plus an L2 penalty on weights."""
    dim = len(point)
    ridge = np.append(np.full(len(point) - 1, penalty), 0)
    candidates = point[None]
    min_risk = np.inf
    multiplier = 1.0
    for _ in range(MAX_ITERATIONS):
        base, clipped = risk_fn(candidates).reshape(2, len(candidates), -1)
        risks = base[:, 0] + clipped[:, 0].clip(0) + candidates**2 @ ridge / 2
        best = risks.argmin()
        if risks[best] > min_risk - TOLERANCE:
            return candidates[best] if risks[best] < min_risk else point
        point = candidates[best]
        min_risk = risks[best]
        base = base[best]
        clipped = clipped[best]

        hessian = (base + multiplier * clipped)[1 + dim :].reshape(dim, dim) + np.diag(
            ridge
        )
        eigvals, eigvecs = np.linalg.eigh(hessian)
        base_grad = (base[1 : 1 + dim] + ridge * point) @ eigvecs
        clipped_grad = clipped[1 : 1 + dim] @ eigvecs
        inverses = 1 / (np.abs(eigvals) + _DAMPING_FACTORS[:, None])
        # Weight the second term so that a step does not take it below 0.
        multipliers = (
            (clipped[0] - inverses @ (base_grad * clipped_grad))
            / (inverses @ clipped_grad**2 + 1e-30)
        ).clip(0, 1)
        candidates = (
            point
            - inverses * (base_grad + multipliers[:, None] * clipped_grad) @ eigvecs.T
        )
        multiplier = multipliers[best]
    raise ConvergenceError(f"The risk still fell after {MAX_ITERATIONS} steps.")

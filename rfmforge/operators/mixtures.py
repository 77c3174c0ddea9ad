"""Gaussian mixtures with full covariances, as fits that share their passes over the points.

Starts take k-means++ points as means, the covariance of all points and equal weights. Expectation
maximization is accelerated: after two steps the parameters are extrapolated along their path, and
the jump is kept where it does not lower the likelihood. A start has converged once a plain step
raises the mean log-likelihood of a point by less than ``tol``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

from rfmforge.operators.kmeans import start_centers
from rfmforge.operators.passes import Fit, Points, Question, added

MAX_PASSES = 300
RIDGE = 1e-6    # added to covariance diagonals, and their least eigenvalue


@dataclass
class Mixture:
    seed: int
    weights: np.ndarray      # (k,)
    means: np.ndarray        # (k, d)
    covs: np.ndarray         # (k, d, d)
    log_likelihood: float    # total over points
    passes: int
    converged: bool

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        logs, total = log_densities(x, self.weights, self.means, self.covs)
        return np.exp(logs - total[:, None])

    def labels(self, x: np.ndarray) -> np.ndarray:
        return self.probabilities(x).argmax(axis=1)

    def information(self, n: int) -> tuple[float, float]:
        """(BIC, AIC) over the ``n`` points that it was fitted to."""
        k, d = self.means.shape
        p = k * d + k * d * (d + 1) / 2 + k - 1
        return p * np.log(n) - 2 * self.log_likelihood, 2 * p - 2 * self.log_likelihood


def log_densities(x: np.ndarray, weights: np.ndarray, means: np.ndarray,
                  covs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log of each point's weighted component densities, and of their sum."""
    logs = np.empty((len(x), len(weights)))
    for j, (weight, mean, cov) in enumerate(zip(weights, means, covs)):
        factor = np.linalg.cholesky(cov)
        y = np.linalg.solve(factor, (x - mean).T)
        logs[:, j] = (np.log(weight) - 0.5 * (y * y).sum(axis=0) - np.log(np.diag(factor)).sum()
                      - 0.5 * len(mean) * np.log(2 * np.pi))
    top = logs.max(axis=1, keepdims=True)
    return logs, (top + np.log(np.exp(logs - top).sum(axis=1, keepdims=True)))[:, 0]


def expectations(points: Points, *parameters: np.ndarray) -> tuple:
    """Weight, weighted sum and weighted outer products of each component, and the likelihood."""
    logs, total = log_densities(points.x, *parameters)
    share = np.exp(logs - total[:, None])
    outer = np.stack([(points.x * w[:, None]).T @ points.x for w in share.T])
    return share.sum(axis=0), share.T @ points.x, outer, float(total.sum())


def positive_definite(covs: np.ndarray) -> np.ndarray:
    values, vectors = np.linalg.eigh((covs + covs.swapaxes(1, 2)) / 2)
    return (vectors * np.maximum(values, RIDGE)[:, None]) @ vectors.swapaxes(1, 2)


def maximized(weight: np.ndarray, sums: np.ndarray, outer: np.ndarray, _) -> tuple:
    """The parameters that fit the expectations best."""
    safe = np.maximum(weight, 10 * np.finfo(float).eps)
    means = sums / safe[:, None]
    covs = outer / safe[:, None, None] - means[:, :, None] * means[:, None]
    return safe / safe.sum(), means, positive_definite(covs + RIDGE * np.eye(means.shape[1]))


def extrapolated(first: tuple, second: tuple, third: tuple) -> tuple:
    """Parameters further along the path of two steps (squared polynomial extrapolation)."""
    paths = [[np.log(p[0]), *p[1:]] for p in (first, second, third)]
    step = [b - a for a, b in zip(*paths[:2])]
    bend = [c - b - s for b, c, s in zip(*paths[1:], step)]
    size = [np.sqrt(sum((x * x).sum() for x in parts)) for parts in (step, bend)]
    reach = max(1.0, size[0] / size[1]) if size[1] > 0 else 1.0
    logs, means, covs = (a + 2 * reach * s + reach**2 * b for a, s, b in zip(paths[0], step, bend))
    weights = np.exp(logs - logs.max())
    return weights / weights.sum(), means, positive_definite(covs)


def mixture(k: int, seed: int, tol: float = 1e-6, max_passes: int = MAX_PASSES) -> Fit:
    """One start of a mixture with ``k`` components."""
    n, total, outer = yield Question(moments, added)
    center = total / n
    spread = outer / n - np.outer(center, center)
    means = yield from start_centers(k, seed)
    now = np.full(k, 1 / k), means, positive_definite(np.stack([spread + RIDGE * np.eye(len(center))] * k))

    def ask(parameters: tuple) -> Question:
        return Question(expectations, added, parameters)

    answer, passes = (yield ask(now)), 1
    while passes < max_passes:
        second = maximized(*answer)
        last, answer, passes = answer, (yield ask(second)), passes + 1
        if answer[3] - last[3] < tol * n:
            return Mixture(seed, *second, answer[3], passes, True)
        third = maximized(*answer)
        jump = extrapolated(now, second, third)
        after, passes = (yield ask(jump)), passes + 1
        if not after[3] >= answer[3]:
            jump = third
            after, passes = (yield ask(third)), passes + 1
        now, answer = jump, after
    return Mixture(seed, *now, answer[3], passes, False)


def moments(points: Points) -> tuple:
    return len(points.x), points.x.sum(axis=0), points.x.T @ points.x


def starts(k: int, seed: int, n: int) -> list[Callable[[], Fit]]:
    """``n`` starts with the seeds seed, seed + 1, ..."""
    return [partial(mixture, k, seed + i) for i in range(n)]


def best_mixture(mixtures: list[Mixture]) -> Mixture:
    """Largest total log-likelihood; ties go to the smaller seed."""
    return max(mixtures, key=lambda m: (m.log_likelihood, -m.seed))

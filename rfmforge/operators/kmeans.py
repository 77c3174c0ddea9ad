"""K-Means from seeded starts, as fits that share their passes over the points.

A start draws its first centres by k-means++: each point comes next with a chance proportional to
its squared distance from the centres so far, by an exponential race on a hash of the point's id, so
that neither partitions nor row order matter. Lloyd's rounds follow until no centre moves. A cluster
that loses all its points moves to the point farthest from its centre.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

from rfmforge.operators.passes import Fit, Points, Question, added

_MASK64 = (1 << 64) - 1
MAX_ROUNDS = 300
ROUNDING = 1e-12
BLOCK_POINTS = 4096     # points compared at once, so that their distances stay in the cache


@dataclass
class KMeansModel:
    k: int
    seed: int
    centers: np.ndarray
    inertia: float
    rounds: int
    converged: bool

    def labels(self, x: np.ndarray) -> np.ndarray:
        return square_distances(x, self.centers).argmin(axis=1)


def uniforms(h: np.ndarray, seed: int, step: int) -> np.ndarray:
    """Uniform (0, 1) numbers from 64-bit hashes, others for each seed and step (splitmix64)."""
    with np.errstate(over="ignore"):
        z = h ^ np.uint64((seed * 1_000_003 + step * 104_729) & _MASK64)
        z = z + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def square_distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return sum((x[:, i, None] - centers[None, :, i]) ** 2 for i in range(x.shape[1]))


def next_center(points: Points, centers: np.ndarray, seed: int) -> tuple:
    """(race time, hash, coordinates) of the point that wins the race for the next centre."""
    race = uniforms(points.h, seed, len(centers))
    if len(centers):
        d2 = square_distances(points.x, centers).min(axis=1)
        with np.errstate(divide="ignore"):
            race = np.where(d2 > 0, -np.log(race) / d2, np.inf)
    first = np.lexsort([points.h, race])[0] if np.isinf(race.min()) else race.argmin()
    return float(race[first]), int(points.h[first]), points.x[first]


def first_of(a: tuple, b: tuple) -> tuple:
    return min(a, b, key=lambda drawn: drawn[:2])


def cluster_sums(points: Points, centers: np.ndarray) -> tuple:
    """Sums and counts of each cluster's points, their squared distances, and the farthest point.

    The nearest centre is found without the part of a squared distance that all centres share, so
    that one product of matrices compares a block of points with all of them.
    """
    k, n = len(centers), len(points.x)
    compare = np.column_stack([-2 * centers, np.square(centers).sum(axis=1)])
    x = np.vstack([points.x.T, np.ones(n)])
    totals, cost = np.zeros((k, len(x))), np.empty(n)
    for at in range(0, n, BLOCK_POINTS):
        block = x[:, at:at + BLOCK_POINTS]
        away = compare @ block
        own = away == away.min(axis=0)
        if np.count_nonzero(own) != block.shape[1]:     # several centres are equally near
            own = away.argmin(axis=0) == np.arange(k)[:, None]
        own = own.astype(float)
        totals += own @ block.T
        cost[at:at + BLOCK_POINTS] = np.square(block[:-1] - centers.T @ own).sum(axis=0)
    far = cost.argmax()
    return (totals[:, :-1], totals[:, -1].astype(int), float(cost.sum()),
            (float(cost[far]), int(points.h[far]), points.x[far]))


def merged_sums(a: tuple, b: tuple) -> tuple:
    return *added(a[:3], b[:3]), max(a[3], b[3], key=lambda far: far[:2])


def start_centers(k: int, seed: int) -> Fit:
    centers = None
    for _ in range(k):
        chosen = np.empty((0, 0)) if centers is None else centers
        _, _, point = yield Question(next_center, first_of, (chosen, seed))
        centers = point[None] if centers is None else np.vstack([centers, point])
    return centers


def kmeans(k: int, seed: int, max_rounds: int = MAX_ROUNDS, tol: float = 1e-10) -> Fit:
    """One start. A cluster stays empty only where there are fewer distinct points than clusters."""
    centers = yield from start_centers(k, seed)
    moved, rounds = np.inf, 0
    while moved > tol and rounds < max_rounds:
        sums, counts, _, (distance, _, farthest) = yield Question(
            cluster_sums, merged_sums, (centers,))
        new = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centers)
        if distance > 0 and (counts == 0).any():
            new[counts.argmin()] = farthest
        moved, rounds = np.abs(new - centers).max(), rounds + 1
        centers = new
    # Clusters are numbered by their centres, not by the order in which they were drawn.
    centers = centers[np.lexsort(centers.T[::-1])]
    _, _, inertia, _ = yield Question(cluster_sums, merged_sums, (centers,))
    return KMeansModel(k, seed, centers, inertia, rounds, bool(moved <= tol))


def starts(ks: list[int], seed: int, n: int) -> list[Callable[[], Fit]]:
    """``n`` starts for every k; start i has seed + i and draws the same whatever runs beside it."""
    return [partial(kmeans, k, seed + i) for k in ks for i in range(n)]


def best_models(models: list[KMeansModel]) -> dict[int, KMeansModel]:
    """The model of least inertia for each k; ties go to the smaller seed.

    Starts that end at the same centres differ by rounding only, which counts as a tie.
    """
    best = {}
    for k in sorted({m.k for m in models}):
        least = min(m.inertia for m in models if m.k == k)
        best[k] = min((m for m in models if m.k == k and m.inertia <= least * (1 + ROUNDING)),
                      key=lambda m: m.seed)
    return best

"""Helpers for the tuning job: the next trial by expected improvement, softmax weights.

The expensive part of tuning is the cross-validated Spark fits per trial; choosing
the next trial only needs the trial table (trials x parameters), so the
Gaussian-process surrogate is a few small numpy solves on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np


def softmax_weights(raw: Sequence[float], names: Sequence[str]) -> dict[str, float]:
    """Member weights as the softmax of unconstrained scores (positive, summing to 1)."""
    x = np.asarray(raw, dtype=float)
    e = np.exp(x - x.max())
    w = e / e.sum()
    return {n: float(v) for n, v in zip(names, w)}


def shrunk(bounds: np.ndarray, best: np.ndarray, share: float) -> np.ndarray:
    """Ranges of ``share`` of their width around the best point, moved where needed to stay inside ``bounds``."""
    width = (bounds[:, 1] - bounds[:, 0]) * share
    low = np.clip(best - width / 2, bounds[:, 0], bounds[:, 1] - width)
    return np.column_stack([low, low + width])


def search(score: Callable[[list[np.ndarray]], list[float]], bounds: np.ndarray, stages: int, each: int, seed: int = 0, share: float = 0.5) -> tuple[list[np.ndarray], list[float]]:
    """Points tried and their scores, higher being better.

    The first stage tries ``each`` random points.  Every later one searches ranges that are ``share`` as wide as before,
    around the best point so far: first where the most improvement is expected, then at random, so that the points of a
    stage can be scored side by side.
    """
    rng = np.random.default_rng(seed)
    xs, ys, ranges = [], [], bounds
    for stage in range(stages):
        if stage:
            ranges = shrunk(bounds, xs[int(np.argmax(ys))], share**stage)
        new = [rng.uniform(ranges[:, 0], ranges[:, 1]) for _ in range(each)]
        if stage:
            new[0] = expected_improvement_next(np.array(xs), np.array(ys), ranges, rng)
        xs += new
        ys += score(new)
    return xs, ys


def _kernel(a: np.ndarray, b: np.ndarray, length: float) -> np.ndarray:
    d = ((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)
    return np.exp(-0.5 * d / (length * length))


def _phi(z: np.ndarray) -> np.ndarray:
    return np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)


def _cdf(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.vectorize(math.erf)(z / math.sqrt(2)))


def expected_improvement_next(xs: np.ndarray, ys: np.ndarray, bounds: np.ndarray, rng: np.random.Generator, candidates: int = 2000, length: float = 0.3, noise: float = 1e-4) -> np.ndarray:
    """The candidate in ``bounds`` with the largest expected improvement over the best trial."""
    lo, hi = bounds[:, 0], bounds[:, 1]
    span = np.where(hi > lo, hi - lo, 1.0)
    z = (xs - lo) / span
    mu_y, sd_y = ys.mean(), ys.std() or 1.0
    y = (ys - mu_y) / sd_y
    k = _kernel(z, z, length) + noise * np.eye(len(z))
    inverse = np.linalg.inv(k)
    cand = rng.random((candidates, len(bounds)))
    ks = _kernel(cand, z, length)
    # Plain sums: large threaded products can stall in a process that has started the JVM.
    mean = np.einsum("ij,jk,k->i", ks, inverse, y)
    var = np.clip(1.0 - np.einsum("ij,jk,ik->i", ks, inverse, ks), 1e-12, None)
    sd = np.sqrt(var)
    best = y.max()
    gap = mean - best
    zz = gap / sd
    ei = gap * _cdf(zz) + sd * _phi(zz)
    return lo + cand[int(np.argmax(ei))] * span

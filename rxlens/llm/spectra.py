"""The eigendecomposition of a scatter matrix, kept up to date as vectors arrive.

A scatter matrix is the sum of the outer products of centred vectors. One more vector changes it by
one outer product, and the new eigenvalues are the roots of the secular equation
``1 + sum(z**2 / (old - new)) = 0``. Directions that the vector doesn't touch, and all but one of
those with equal eigenvalues, are deflated: they stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPS = np.finfo(float).eps
STEPS = 60


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots for rising ``poles`` and positive ``weights`` (z squared), and ``poles - roots`` as columns.

    Every root lies between its pole and the next one. It is kept as a distance from the nearer of
    them, so that differences stay exact to the last digits.
    """
    n = len(poles)
    above = np.append(poles[1:], poles[-1] + 1.5 * weights.sum())
    gaps = above - poles
    from_poles = poles[:, None] - poles
    middle = 1 + (weights[:, None] / (from_poles - gaps / 2)).sum(0)
    nearer_below = middle >= 0
    nearer_below[-1] = True
    shifted = poles[:, None] - np.where(nearer_below, poles, above)
    low = np.where(nearer_below, 0, -gaps / 2)
    high = np.where(nearer_below, np.where(middle >= 0, gaps / 2, gaps), 0)
    low = np.where(nearer_below & (middle < 0), gaps / 2, low)
    at = (low + high) / 2
    left = np.tri(n, dtype=bool).T  # poles up to the root's own
    for _ in range(STEPS):
        distance = shifted - at
        terms = weights[:, None] / distance
        value = 1 + terms.sum(0)
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        slopes = terms / distance
        lower, slope = (slopes * left).sum(0), slopes.sum(0)
        # the root of a function with the same value and slopes that has just the two nearest poles
        a, b = distance.diagonal(), np.append(distance.diagonal(-1), above[-1] - poles[-1] - at[-1])
        c = value - a * lower - b * (slope - lower)
        p, q = (a + b) * value - a * b * slope, a * b * value
        root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(p > 0, 2 * q / (p + root), (p - root) / (2 * c))
        new = at + step
        new = np.where((new > low) & (new < high) | (new == at), new, (low + high) / 2)
        close = np.abs(new - at) <= 1e-8 * np.abs(new)
        at = new
        if close.all():  # steps shrink quadratically, so the next one would be below the last digit
            break
    return np.where(nearer_below, poles, above) + at, shifted - at


def updated(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) after adding the outer product of ``added``."""
    z = vectors.T @ added
    scale = max(values[-1], z @ z)
    if not scale > 0:
        return values, vectors
    tiny = 8 * EPS * len(z) * scale
    vectors = vectors.copy()
    starts = np.flatnonzero(np.r_[True, np.diff(values) > tiny])
    for start, end in zip(starts, np.r_[starts[1:], len(z)]):
        if end - start > 1:  # turn equal directions so that one of them takes the whole change
            mirror, length = z[start:end].copy(), np.linalg.norm(z[start:end])
            mirror[-1] += np.copysign(length, mirror[-1])
            size = mirror @ mirror
            if size > 0:
                own = vectors[:, start:end]
                vectors[:, start:end] = own - np.outer(own @ mirror, mirror) * (2 / size)
                z[end - 1], z[start : end - 1] = -np.copysign(length, z[end - 1]), 0
    moving = np.flatnonzero(np.abs(z) * np.sqrt(scale) > tiny)
    if len(moving):
        poles, part = values[moving], z[moving]
        roots, distances = secular_roots(poles, part**2)
        # weights that belong exactly to the computed roots keep the eigenvectors orthogonal
        apart = poles[:, None] - poles
        np.fill_diagonal(apart, -1)
        part = np.copysign(np.sqrt(np.abs((distances / apart).prod(1))), part)
        turn = part[:, None] / distances
        turn /= np.linalg.norm(turn, axis=0)
        values = values.copy()
        values[moving], vectors[:, moving] = roots, vectors[:, moving] @ turn
    order = np.argsort(values)
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number and exact sums of some integer vectors, and the eigendecomposition of their scatter."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width))

    def add(self, row: np.ndarray) -> None:
        """Takes in one more vector."""
        if self.n:
            change = (self.n * row - self.sums) / np.sqrt(self.n * (self.n + 1.0))
            self.values, self.vectors = updated(self.values, self.vectors, change)
        self.n, self.sums = self.n + 1, self.sums + row

    def merge(self, other: Spectrum) -> Spectrum:
        """The spectrum of both sets of vectors: the other's directions are added one by one."""
        if not self.n or not other.n:
            return self if self.n else other
        values, vectors = self.values, self.vectors
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                values, vectors = updated(values, vectors, np.sqrt(value) * vector)
        n = self.n + other.n
        means = other.sums / other.n - self.sums / self.n
        values, vectors = updated(values, vectors, means * np.sqrt(self.n * (other.n / n)))
        return Spectrum(n, self.sums + other.sums, values, vectors)

"""Integer matrix products by Strassen's recursion.

Seven products of half-size blocks replace eight. Sides are padded with zeros to even length, and
all sums are of 64-bit integers, so results are exact (modulo 2**64).
"""

from __future__ import annotations

import numpy as np

LEAF = 32


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for int64 matrices."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ np.ascontiguousarray(b.T).T  # the columns side by side in memory
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    out = np.empty((2 * i, 2 * j), np.int64)

    both = product(a11 + a22, b11 + b22)
    out[:i, :j] = both
    out[i:, j:] = both
    low = product(a21 + a22, b11)
    out[i:, :j] = low
    out[i:, j:] -= low
    right = product(a11, b12 - b22)
    out[:i, j:] = right
    out[i:, j:] += right
    left = product(a22, b21 - b11)
    out[:i, :j] += left
    out[i:, :j] += left
    high = product(a11 + a12, b22)
    out[:i, :j] -= high
    out[:i, j:] += high
    out[i:, j:] += product(a21 - a11, b11 + b12)
    out[:i, :j] += product(a12 - a22, b21 + b22)
    return out[:rows, :columns]

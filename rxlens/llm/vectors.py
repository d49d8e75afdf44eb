"""Arrow lists of numbers as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector and all its entries are there and finite."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers, none longer than ``width``, as rows; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = flat
    return rows

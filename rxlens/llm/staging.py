"""Intermediate tables in the cluster's shared folder, and sums of fixed-size count vectors."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.session import checkpoint_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """An unused path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/rxlens-{purpose}-{uuid.uuid4().hex}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again.

    Later steps read the files instead of recomputing the rows, also after executors are lost.
    The files stay for the readers of the returned frame; the folder's owner expires them.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


BLOCK = 1 << 14


def vector_rows(vector: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """The non-zero blocks of an integer vector, as rows for :func:`summed_vector`."""
    for start in range(0, len(vector), BLOCK):
        part = vector[start : start + BLOCK]
        if part.any():
            yield start // BLOCK, part.astype(np.int64).tobytes()


def summed_vector(rows: DataFrame, length: int) -> np.ndarray:
    """The sum of all tasks' vectors; ``rows`` has columns block and counts.

    Blocks are summed pairwise by key, so no task holds more than a few of them, and the driver
    gets one vector of the fixed ``length``.
    """
    add: Callable = lambda a, b: (np.frombuffer(a, np.int64) + np.frombuffer(b, np.int64)).tobytes()
    blocks = (
        rows.where(F.col("block").isNotNull())
        .select("block", "counts")
        .rdd.map(lambda r: (r[0], bytes(r[1])))
        .reduceByKey(add)
        .collect()
    )
    total = np.zeros(-(-length // BLOCK) * BLOCK, np.int64)
    for block, counts in blocks:
        part = np.frombuffer(counts, np.int64)
        total[block * BLOCK : block * BLOCK + len(part)] = part
    return total[:length]

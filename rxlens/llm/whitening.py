"""Embeddings turned to their principal directions and scaled to unit variance.

Every partition keeps an eigendecomposition up to date while it reads its vectors, and those of the
partitions are merged in a tree. The merged directions then serve as the basis of one more pass,
which measures the covariance within it. That is all but diagonal, and its eigenvectors correct the
directions to the last digits (a Rayleigh-Ritz step).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.llm.spectra import Spectrum
from rxlens.llm.vectors import finite, matrix

STEP_ROWS = 4096
LEAST_SHARE = 1e-12  # directions with less of the largest variance count as having none


def _steps(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), STEP_ROWS):
            part = batch.slice(start, STEP_ROWS)
            yield part, matrix(part.column(0), width)


def _spectrum(rows: DataFrame, width: int) -> Spectrum:
    """The spectrum of all rows; a task's part of it has a fixed size."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(width)
        for _, codes in _steps(batches, width):
            for row in codes:
                own.add(row)
        parts = [own.sums, own.values, own.vectors]
        yield pa.record_batch([pa.array([own.n]), *(pa.array([x.tobytes()]) for x in parts)], names=["n", "sums", "values", "vectors"])

    def opened(row) -> Spectrum:
        return Spectrum(row[0], np.frombuffer(row[1], np.int64), np.frombuffer(row[2]), np.frombuffer(row[3]).reshape(width, width))

    parts = rows.select("codes").mapInArrow(collect, "n long, sums binary, values binary, vectors binary")
    return parts.rdd.map(opened).treeAggregate(Spectrum.empty(width), Spectrum.merge, Spectrum.merge)


def _covariance(rows: DataFrame, width: int, project: Callable[[np.ndarray], np.ndarray], n: int, size: int) -> np.ndarray:
    """The covariance, with divisor ``n``, of the projected rows."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size + 1, size + 1))
        for _, codes in _steps(batches, width):
            values = np.pad(project(codes), ((0, 0), (0, 1)), constant_values=1)
            products += values.T @ values
        yield pa.record_batch([pa.array([products.tobytes()])], names=["products"])

    parts = rows.select("codes").mapInArrow(collect, "products binary").rdd.map(lambda r: np.frombuffer(r[0]).reshape(size + 1, size + 1))
    total = parts.treeAggregate(np.zeros((size + 1, size + 1)), np.add, np.add) / n
    return total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1])


def whitened(vectors: DataFrame, components: int = 32, scale: float = 65536, keep_constant: bool = False) -> DataFrame:
    """A row for every vector of ``vectors`` (vec_id, embedding) and each of its first ``components``.

    Entries become whole numbers, floor(scale * entry), so that sums are exact. Components are the unit
    eigenvectors of their covariance (divisor: number of vectors), numbered from 1 by falling variance.
    Returns vec_id, component, n (number of vectors), deviation (sum over entries of
    (n * entry - sum)**2; null if it needs more than 64 bits), whitened (the centred vector along the
    component, in standard deviations), explained (the component's share of all variance) and
    identity_error (how far the measured covariance of the results is from the identity).

    Vectors that are null or have a null or infinite entry or a NaN are dropped. Shorter vectors end in zeros.
    Repeated rows count as often as they occur. Directions without variance are no components, so
    equal vectors give no rows, nor does an empty table. With ``keep_constant`` such directions are
    the last components: whitened is null there, explained is 0, and identity_error leaves them out.
    Other columns are ignored. The width of a vector squared, and the largest entry times the number
    of vectors, must fit in a task's memory and in 63 bits.
    """
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(finite(F.col("embedding"))).select(codes.alias("codes"), "vec_id")
    kind = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}"
    schema = f"{kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    width = rows.agg(F.max(F.size("codes"))).first()[0]
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)

    found = _spectrum(rows, width)
    n, sums = found.n, found.sums
    basis = np.linalg.qr(found.vectors)[0]

    def centred(codes: np.ndarray) -> np.ndarray:
        return (n * codes - sums) / n

    inner = _covariance(rows, width, lambda codes: centred(codes) @ basis, n, width)
    values, turn = np.linalg.eigh(inner)
    largest = np.argsort(-values, kind="stable")[:components]
    varied = largest[values[largest] > LEAST_SHARE * max(values.max(), 0)]
    size = len(largest) if keep_constant else len(varied)
    if not size:
        return vectors.sparkSession.createDataFrame([], schema)
    constant = np.arange(size) >= len(varied)
    directions, explained = np.zeros((width, size)), np.zeros(size)
    directions[:, ~constant] = basis @ turn[:, varied] / np.sqrt(values[varied])
    explained[~constant] = values[varied] / np.trace(inner)
    measured = _covariance(rows, width, lambda codes: centred(codes) @ directions, n, size)
    error = float(np.abs(measured - np.diag(~constant)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, codes in _steps(batches, width):
            apart = n * codes - sums
            fits = (apart.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((apart * apart).sum(1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(part)), size))
            count = len(each)
            yield pa.record_batch([
                part.column(1).take(each), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(part))), pa.array(np.full(count, n)),
                deviation.take(each), pa.array((apart / n @ directions).ravel(), mask=np.tile(constant, len(part))), pa.array(np.tile(explained, len(part))), pa.array(np.full(count, error)),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)

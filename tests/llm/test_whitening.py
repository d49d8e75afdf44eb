"""Whitening against a direct eigendecomposition, and the incremental one step by step."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxlens.llm.spectra import Spectrum
from rxlens.llm.whitening import whitened


def fed(rows):
    spectrum = Spectrum.empty(rows.shape[1])
    for row in rows:
        spectrum.add(row)
    return spectrum


@pytest.mark.parametrize("rows, width", [(200, 12), (6, 12), (50, 1), (1, 3), (0, 3)])
def test_spectra_follow_added_and_merged_vectors(rows, width):
    """Also with fewer vectors than dimensions, repeated vectors and far from zero."""
    x = np.random.default_rng(3).integers(-50, 50, (rows, width)) * np.arange(1, width + 1) + 1_000_000
    x[rows // 2 : rows // 2 + rows // 4] = x[:1]
    scatter = (x - x.mean(0)).T @ (x - x.mean(0)) if rows else np.zeros((width, width))
    for found in (fed(x), fed(x[: rows // 3]).merge(fed(x[rows // 3 :])), fed(x).merge(Spectrum.empty(width))):
        assert found.n == rows and (found.sums == x.sum(0)).all()
        assert found.vectors.T @ found.vectors == pytest.approx(np.eye(width), abs=1e-10)
        assert found.vectors * found.values @ found.vectors.T == pytest.approx(scatter, abs=1e-7 * max(1, scatter.max()))


def test_equals_a_direct_eigendecomposition(spark, data_root):
    """On vectors far from zero, with nulls among them."""
    source = spark.read.parquet(f"{data_root}/odd/embeddings.parquet")
    moved = source.withColumn("embedding", F.transform("embedding", lambda x: F.floor(64 * x.cast("double")) + 1_000_000)).repartition(5)
    rows = {r.vec_id: np.array(r.embedding) for r in moved.where("embedding is not null").collect()}
    ids = sorted(rows)
    x = np.array([rows[i] for i in ids])
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    got = whitened(moved, scale=1).toPandas()
    assert len(got) == 32 * len(ids) and set(got.n) == {len(ids)} and got.identity_error.max() < 1e-9
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = (centred @ vectors / np.sqrt(values))[:, ::-1][:, :32]
    assert np.abs(table) == pytest.approx(np.abs(expected), abs=1e-6)
    assert got.explained[:32].to_numpy() == pytest.approx((values / values.sum())[::-1][:32])
    deviations = got.drop_duplicates("vec_id").set_index("vec_id").deviation
    assert [int(deviations[i]) for i in ids] == [sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(rows[i], x.sum(0))) for i in ids]


def test_odd_rows(spark):
    def table(rows):
        return spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, codes string")

    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0]), (3, None), (4, [None, 1.0]), (5, [float("inf"), 0.0]), (6, []), (None, [3.0, 1.0])]
    got = whitened(table(rows)).collect()
    assert Counter((r.vec_id, r.component) for r in got) == Counter((i, c) for i in (None, 1, 1, 2, 6) for c in (1, 2))
    assert {r.n for r in got} == {5} and max(r.identity_error for r in got) < 1e-9
    assert whitened(table([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    assert whitened(table([(1, None)])).count() == whitened(table([])).count() == 0

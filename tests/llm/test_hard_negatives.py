"""Hard negatives against a plain loop over all pairs, and exact tile products."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxlens.llm import hard_negatives as module
from rxlens.llm.hard_negatives import hard_negatives
from rxlens.llm.tile_products import product


@pytest.mark.parametrize("shape", [(1, 1, 1), (40, 64, 33), (65, 67, 129), (200, 100, 35), (0, 40, 40)])
def test_products_are_exact(shape):
    numbers = np.random.default_rng(1)
    a, b = numbers.integers(-2**40, 2**40, shape[:2]), numbers.integers(-2**20, 2**20, shape[1:])
    assert (product(a, b).astype(object) == (a @ b).astype(object)).all()


def mined(rows):
    """The expected rows, by comparing every anchor with every row."""
    rows = [(i, [math.floor(256 * x) for x in v], c) for i, v, c in rows
            if v is not None and c is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for i, v, c in rows:
        if i % 100:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, d) for j, w, d in rows)
        for p, j, d in [x for x in scored if x[2] == c and x[1] != i][:5]:
            window = [x for x in scored if x[2] != c and -80 * p <= -100 * x[0] <= -100 * p][:5]
            found |= {(i, j, k, n, -p, -s) for k, (s, n, _) in enumerate(window, 1)}
    return found


def test_equals_a_loop_over_all_pairs(spark, data_root, monkeypatch):
    """Small tiles, so that heaps are merged within and across them."""
    monkeypatch.setattr(module, "TILE_ROWS", 150)
    monkeypatch.setattr(module, "STEP_ROWS", 60)
    vectors = spark.read.parquet(f"{data_root}/odd/embeddings.parquet")
    near = vectors.withColumn("vec_id", F.col("vec_id") * 20)  # more anchors
    expected = mined([(r.vec_id, r.embedding, r.label) for r in near.collect()])
    assert len(expected) > 1000
    got = [tuple(r) for r in hard_negatives(near).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_odd_rows(spark):
    def table(rows):
        return spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, label int, across string, codes int")

    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0], 1), (2, [1.0, 5.0], 1), (3, [0.9, 0.0], 2), (4, [0.9, 7.0], 2),
            (5, None, 2), (6, [None, 1.0], 2), (7, [float("nan")], 2), (8, [1.0], None), (9, [-1.0, 0.0], 2), (100, [1.0, 1.0], 3), (None, [0.9], 2), (10, [], 2)]
    got = sorted(tuple(r) for r in hard_negatives(table(rows)).collect())
    assert got == [(0, p, k, n, 65536, 256 * s) for p in (1, 2) for k, (n, s) in enumerate([(100, 256), (3, 230), (4, 230)], 1)]
    assert hard_negatives(table([])).count() == 0

"""Raking meets all margins, and the sample follows the probabilities."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxlens.llm import mixing
from rxlens.llm.mixing import flattened, mixed, rake, sampling_plan


def test_all_margins_meet_their_targets():
    rng = np.random.default_rng(1)
    members = [m.ravel() for m in np.meshgrid(range(5), range(3), range(4), indexing="ij")]
    totals = rng.gamma(0.5, 1000, 60) + 1
    targets = [rng.dirichlet(np.full(n, 5.0)) for n in (5, 3, 4)]
    fitted = totals / totals.sum() * rake(totals, members, targets)
    for own, target in zip(members, targets):
        assert np.bincount(own, fitted) == pytest.approx(target, abs=1e-6)


def test_sample_follows_targets(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    plan = sampling_plan(docs).persist()
    assert plan.count() == docs.count()
    chosen = F.sum(F.col("n_tokens") * F.col("probability"))
    for margin in ("source_group", "lang_group", "topic"):
        rows = plan.groupBy(margin).agg(F.sum("n_tokens"), chosen).collect()
        expected = flattened(np.array([r[1] for r in rows], float))
        got = np.array([r[2] for r in rows])
        assert got / got.sum() == pytest.approx(expected, abs=0.01)  # weights are bounded
    drawn, chances = plan.agg(F.sum(F.col("selected").cast("int")), F.sum("probability")).first()
    assert abs(drawn - chances) < 4 * np.sqrt(chances)
    assert 0.45 < drawn / docs.count() and plan.agg(F.max("probability")).first()[0] == 1
    plan.unpersist()


def test_odd_rows(spark, documents):
    rows = [(1, None, None, None), (1, None, None, None), (2, "", "en", "a"), (3, "x " * 200_000, "de", None), (4, "one two", "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("topic", F.lit("own"))
    assert sampling_plan(docs).where("probability between 0 and 1").count() == 5
    assert mixed(docs).columns == ["doc_id", "text", "lang", "source", "topic"]
    assert mixed(documents([])).count() == 0


def test_every_source_has_its_own_target(spark, monkeypatch):
    """Also beyond a thousand sources, and the same by joins as at once."""
    rows = [(k, f"word{k % 7} " * (1 + k % 5 * 20), "en" if k % 3 else "de", f"site{k % 1200}") for k in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    local = {r.document.doc_id: r for r in sampling_plan(docs).collect()}
    assert len({r.source_group for r in local.values()}) == 1200
    monkeypatch.setattr(mixing, "LOCAL_CELLS", 100)
    joined = {r.document.doc_id: r.probability for r in sampling_plan(docs).collect()}
    assert joined == pytest.approx({k: r.probability for k, r in local.items()}, abs=0.01)

"""Fingerprints: equality, order, adding, taking out, and the likeness estimate."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rxlens.llm.multiset_hash import as_text, combined, fingerprint, likeness, removed


def test_parts_add_up_in_any_order(spark):
    a, b = "One part. Another,\nthird line\n", " added text! No end"
    df = spark.createDataFrame([(a, b, None, ""), ("x." * 70000, "y", None, "")], "a string, b string, none string, empty string")
    fa, fb, both = (fingerprint(F.col(c) if c != "ab" else F.concat("a", "b")) for c in ("a", "b", "ab"))
    for row in df.select(
        (combined(fa, fb) == both).alias("added"), (removed(both, fb) == fa).alias("removed"),
        (fingerprint(F.col("none")) == fingerprint(F.col("empty"))).alias("null_is_empty"),
        (fingerprint(F.lit("a.b.c.")) == fingerprint(F.lit("c.a.b."))).alias("order"),
        (as_text(fa) != as_text(fb)).alias("differ"),
    ).collect():
        assert all(row)


def test_likeness_follows_the_share_of_common_parts(spark):
    rng = random.Random(9)
    rows = []
    for k in range(200):
        parts = [f"part {rng.getrandbits(40)}." for _ in range(rng.choice([2, 10, 60, 400]))]
        kept = rng.randint(0, len(parts))
        other = parts[:kept] + [f"new {rng.getrandbits(40)}." for _ in range(len(parts) - kept)]
        rows.append(("".join(parts)[:-1], "".join(other)[:-1], kept / (2 * len(parts) - kept)))
    df = spark.createDataFrame(rows, "a string, b string, truth double")
    got = df.select("truth", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).collect()
    assert all(0 <= r.near <= 1 for r in got)
    assert sum(abs(r.near - r.truth) for r in got) / len(got) < 0.08
    assert max(abs(r.near - r.truth) for r in got) < 0.4


def test_likeness_of_texts_with_very_different_numbers_of_parts(spark):
    """Two thirds and a thousandth of 300,000 comma-separated numbers."""
    long, most, few = (",".join(map(str, range(n))) + "," for n in (300_000, 200_000, 300))
    df = spark.createDataFrame([(long,), (most,), (few,)], "text string").select(fingerprint(F.col("text")).alias("value"))
    long, most, few = (r.value for r in df.collect())
    pairs = spark.createDataFrame([(long, most, 2 / 3), (most, long, 2 / 3), (long, few, 0.001)], "a array<long>, b array<long>, truth double")
    for row in pairs.select("truth", likeness(F.col("a"), F.col("b")).alias("near")).collect():
        assert abs(row.near - row.truth) < 0.2

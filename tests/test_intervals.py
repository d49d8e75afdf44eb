"""Binned interval operators equal their brute-force definitions, whatever the bin width.

The rows are built here and include the awkward cases: ties on time, repeated rows, open-ended
and inverted intervals, touching endpoints, intervals spanning many bins and a patient with
many more rows than the others.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rxlens.operators.intervals import overlapping_pairs, point_in_interval_join, previous_in_order

T0 = dt.datetime(2000, 1, 1)


def _rows(n: int, seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        patient = "hot" if i % 3 == 0 else f"p{rnd.randint(1, 6)}"
        start = T0 + dt.timedelta(days=rnd.randint(0, 900), hours=rnd.choice([0, 0, 5, 23]))
        kind = rnd.random()
        if kind < 0.15:
            stop = None
        elif kind < 0.25:
            stop = start - dt.timedelta(days=rnd.randint(1, 40))
        elif kind < 0.35:
            stop = start
        else:
            stop = start + dt.timedelta(days=rnd.choice([0, 1, 29, 30, 31, 200, 700]))
        code = rnd.choice(["c1", "c2"])
        rows.append((i, patient, code, start, stop))
    # an exact repeat of a row under a new id, and a tie on start
    rows.append((n + 1, *rows[4][1:]))
    rows.append((n + 2, rows[5][1], rows[5][2], rows[5][3], rows[5][4]))
    return rows


SCHEMA = "id bigint, patient string, code string, start timestamp_ntz, stop timestamp_ntz"


@pytest.mark.parametrize("bin_days,tie_chunk", [(1, 100_000), (7, 3), (30, 1), (3650, 2)])
def test_previous_in_order_equals_lag(spark, bin_days, tie_chunk):
    rows = _rows(300)
    # Many exact copies of one fill at one instant, under consecutive and scattered ids.
    copy = rows[10][1:]
    rows += [(1000 + i, *copy) for i in range(25)] + [(5000 + 7 * i, *copy) for i in range(10)]
    df = spark.createDataFrame(rows, SCHEMA)
    expected = df.withColumn(
        "prev", F.lag("stop").over(Window.partitionBy("patient", "code").orderBy("start", "id"))
    )
    got = previous_in_order(df, ["patient", "code"], "start", "id", "stop", "prev", bin_days, tie_chunk)
    assert got.count() == df.count()
    assert sorted(got.select("id", "prev").collect()) == sorted(expected.select("id", "prev").collect())


@pytest.mark.parametrize("bin_days,open_bin_days", [(1, 365), (30, 7), (365, 90)])
def test_point_in_interval_join_equals_brute_force(spark, bin_days, open_bin_days):
    meds = spark.createDataFrame(_rows(250), SCHEMA).select(
        F.col("id").alias("mid"), "patient", F.col("start").alias("ms"), F.col("stop").alias("me")
    )
    rnd = random.Random(3)
    visits = spark.createDataFrame(
        [(f"e{i}", rnd.choice(["hot", "p1", "p2", "p9"]), T0 + dt.timedelta(days=rnd.randint(-10, 1000), hours=rnd.randint(0, 23)))
         for i in range(120)],
        "eid string, patient string, et timestamp_ntz",
    )
    got = point_in_interval_join(visits, meds, "patient", "et", "ms", "me", bin_days, open_bin_days=open_bin_days)
    got = got.select("eid", "mid")
    brute = visits.join(meds, "patient").where(
        (F.col("ms") <= F.col("et")) & (F.col("me").isNull() | (F.col("et") <= F.col("me")))
    ).select("eid", "mid")
    assert sorted(got.collect()) == sorted(brute.collect())


@pytest.mark.parametrize("bin_days", [1, 30, 365])
def test_overlapping_pairs_equals_brute_force(spark, bin_days):
    rows = spark.createDataFrame(_rows(220), SCHEMA).select("patient", "id", "start", "stop")
    got = overlapping_pairs(rows, rows, ["patient"], "id", "start", "stop", bin_days).select("id_a", "id_b")
    a, b = rows.alias("a"), rows.alias("b")
    brute = a.join(b, "patient").where(
        (F.col("a.id") < F.col("b.id"))
        & (F.col("b.stop").isNull() | (F.col("a.start") <= F.col("b.stop")))
        & (F.col("a.stop").isNull() | (F.col("b.start") <= F.col("a.stop")))
    ).select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"))
    got_rows = got.collect()
    assert len(got_rows) == len(set(got_rows)), "a pair was emitted twice"
    assert sorted(got_rows) == sorted(brute.collect())


def test_touching_and_inverted_intervals(spark):
    def t(d):
        return T0 + dt.timedelta(days=d)

    rows = spark.createDataFrame(
        [("p", 1, t(0), t(10)), ("p", 2, t(10), t(20)), ("p", 3, t(15), t(5)), ("p", 4, t(40), None), ("p", 5, t(3), t(60))],
        "patient string, id bigint, start timestamp_ntz, stop timestamp_ntz",
    )
    got = {(r.id_a, r.id_b) for r in overlapping_pairs(rows, rows, ["patient"], "id", "start", "stop", 7).collect()}
    # 1-2 touch; 3 is inverted (15..5) and sits inside 5's span 3..60; 4 is open from day 40.
    assert got == {(1, 2), (1, 5), (2, 5), (3, 5), (4, 5)}


def test_sides_with_different_keys(spark):
    """Rows meet by the other's kind; a further column of the first side comes along."""
    rows = spark.createDataFrame(
        [(2, "x", T0, T0), (1, "y", T0, None), (3, "y", T0 + dt.timedelta(days=9), None), (4, "x", T0 + dt.timedelta(days=99), None)],
        "id bigint, kind string, start timestamp_ntz, stop timestamp_ntz")
    a = rows.withColumn("key", F.when(F.col("kind") == "x", "y").otherwise("x")).withColumn("note", F.lit("n"))
    b = rows.withColumn("key", F.col("kind"))
    got = overlapping_pairs(a, b, ["key"], "id", "start", "stop", 7).select("id_a", "kind_a", "id_b", "kind_b", "note").collect()
    assert sorted(map(tuple, got)) == [(1, "y", 2, "x", "n"), (1, "y", 4, "x", "n"), (3, "y", 4, "x", "n")]

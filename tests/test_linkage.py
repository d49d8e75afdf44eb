"""Registrations of the same person, on people made up for the test."""

from __future__ import annotations

import random

from rxlens.plans.linkage import DETAILS, duplicate_patients


def test_mistyped_and_incomplete_registrations(spark):
    rng = random.Random(3)
    people = [[f"Ab{rng.randrange(60)}x", f"Mi{rng.randrange(40)}", f"Ly{rng.randrange(60)}z", f"{1940 + rng.randrange(60)}-0{1 + i % 9}-11",
               f"{rng.randrange(10**9):09}", f"S{rng.randrange(10**8)}", "NA", f"{i} Road", f"Town {i % 7}", "FM"[i % 2]] for i in range(80)]
    again = {0: {"ssn": None, "birthdate": people[0][3][:-1] + "2"}, 1: {"first": people[1][2], "last": people[1][0]},
             2: {"address": "", "ssn": people[2][4][:-2] + people[2][4][:-3:-1]}, 3: {}}
    copies = [(f"again-{i}", *[changed.get(c, v) for c, v in zip(DETAILS, people[i])]) for i, changed in again.items()]
    nothing_known = [("empty-1", *[None] * 10), ("empty-2", *[""] * 10)]
    rows = [(f"p-{i}", *p) for i, p in enumerate(people)] + copies + copies[:1] + nothing_known
    found = duplicate_patients(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ("id", *DETAILS)))).collect()
    assert {(r.patient_a, r.patient_b) for r in found} == {(f"again-{i}", f"p-{i}") for i in again}
    assert all(0.5 < r.probability <= 1 for r in found)


def test_nobody_and_one_person(spark):
    schema = ", ".join(f"{c} string" for c in ("id", *DETAILS))
    assert duplicate_patients(spark.createDataFrame([], schema)).collect() == []
    assert duplicate_patients(spark.createDataFrame([("a", *"abcdefghij")], schema)).collect() == []

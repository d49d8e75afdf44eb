"""Ingredient, allergy and cohort analyses on hand-written rows (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rxlens.functions.ingredients import named_ingredients
from rxlens.plans import allergies, cohorts, exposure, ingredients

MEDS = ("id", "patient_id", "encounter_id", "code", "description", "start", "stop")


def table(spark, columns, rows, times=(), dates=()):
    """``rows`` as a table; columns hold text but for ``id`` of numbers, and the given times and dates."""
    kinds = {c: "long" if rows and isinstance(rows[0][k], int) else "string" for k, c in enumerate(columns)}
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in kinds.items()))
    return df.withColumns({c: F.col(c).cast("timestamp_ntz") for c in times} | {c: F.col(c).cast("date") for c in dates})


def meds(spark, *rows):
    """Fills of (patient, description, start, stop), numbered from 1; the code is the description."""
    full = [(k, p, f"prescribed-{p}", d, d, start, stop) for k, (p, d, start, stop) in enumerate(rows, 1)]
    return table(spark, MEDS, full, times=("start", "stop"))


@pytest.mark.parametrize("description, expected", [
    ("24 HR verapamil hydrochloride 120 MG", ["verapamil"]),
    ("12 HR 0.5 ML Insulin", ["insulin"]),
    ("Hydrocodone 5 MG / Ibuprofen 200 MG Oral Tablet", ["hydrocodone", "ibuprofen"]),
    ("aspirin 81 MG / ASPIRIN 325 MG", ["aspirin"]),
    ("24 HR", []),
    ("24 HR / Éstradiol", ["éstradiol"]),
    ("5mg  codeine", ["5mg"]),
    ("", []),
    (None, None),
])
def test_ingredient_names(spark, description, expected):
    df = spark.createDataFrame([(description,)], "d string")
    assert df.select(named_ingredients("d")).first()[0] == expected


def test_joint_use_needs_two_fills(spark):
    rows = meds(
        spark,
        ("touch", "warfarin", "2020-01-01", "2020-02-01"), ("touch", "Ibuprofen", "2020-02-01", None),
        ("apart", "warfarin", "2020-01-01", "2020-02-01"), ("apart", "ibuprofen", "2020-02-02", None),
        ("combined", "codeine / ibuprofen", "2020-01-01", None),
        ("repeated", "codeine / ibuprofen", "2020-01-01", None), ("repeated", "codeine / ibuprofen", "2020-01-01", None),
        ("renewed", "codeine / ibuprofen", "2020-01-01", "2020-02-01"), ("renewed", "codeine / ibuprofen", "2020-01-20", None),
        # One fill stops before it starts: it overlaps only what covers both of its ends.
        ("inverted", "warfarin", "2020-01-01", None), ("inverted", "ibuprofen", "2020-03-01", "2020-02-01"),
        ("inverted", "codeine", "2020-02-10", "2020-02-20"),
        # No single fill lasts from the stop of the other to its start.
        ("bridged", "warfarin", "2020-01-01", "2020-01-05"), ("bridged", "warfarin", "2020-01-05", "2020-01-10"), ("bridged", "ibuprofen", "2020-01-08", "2020-01-03"),
    )
    got = {tuple(r) for r in ingredients.coprescribed_ingredients(spark, rows).collect()}
    assert got == {("ibuprofen", "warfarin", 2, "Increased bleeding risk"), ("codeine", "ibuprofen", 1, None), ("codeine", "warfarin", 1, None)}


def test_joint_use_equals_a_comparison_of_all_fills(spark):
    """Random fills, every third of which stops before it starts."""
    chance = random.Random(3)
    names = ["warfarin", "ibuprofen", "Codeine", "codeine / ibuprofen"]
    fills = [(f"p{k % 25}", chance.choice(names), a := chance.randint(1, 28), None if chance.random() < 0.05 else min(max(a + chance.choice((-6, 3, 6)), 1), 28)) for k in range(200)]
    expected = {}
    for p, d, a, b in fills:
        for q, e, c, f in fills:
            if p == q and (d.lower(), a, b) != (e.lower(), c, f) and (f is None or a <= f) and (b is None or c <= b):
                for x in d.lower().split(" / "):
                    for y in e.lower().split(" / "):
                        if x < y:
                            expected.setdefault((x, y), set()).add(p)
    rows = meds(spark, *[(p, d, f"2020-01-{a:02d}", b and f"2020-01-{b:02d}") for p, d, a, b in fills]).withColumn("code", F.lit("same"))
    got = {(r.ingredient_a, r.ingredient_b): r.patients for r in ingredients.coprescribed_ingredients(spark, rows).collect()}
    assert got == {k: len(v) for k, v in expected.items()}


def test_refills_are_joined_into_one_period(spark):
    rows = meds(spark, *[("p", "warfarin", f"2020-{m:02d}-01", f"2020-{m + 1:02d}-01") for m in range(1, 12)], ("p", "warfarin", "2021-06-01", None))
    got = ingredients.treatment_periods(ingredients.named_fills(rows)).orderBy("start").select("id", "rows", F.to_date("stop")).collect()
    assert [tuple(r) for r in got] == [(1, 11, dt.date(2020, 12, 1)), (12, 1, None)]


def test_ingredients_are_ranked_with_ties_and_zeros(spark):
    drugs = meds(spark, *[("p", d, "2020-01-01", None) for d in ("aspirin / codeine", "Warfarin 5 MG", "rare")])
    lapses = table(spark, ("patient_id", "medication", "adherence_status"),
                   [("a", "aspirin / codeine", "non-adherent"), ("a", "Aspirin / codeine", "non-adherent"), ("b", "Warfarin 5 MG", "adherent")])
    events = table(spark, ("medication_description",), [("Warfarin 5 MG",), ("Warfarin 5 MG",), ("aspirin / codeine",)])
    got = {r.ingredient: tuple(r)[1:] for r in ingredients.ingredient_rankings(drugs, lapses, events).collect()}
    assert got == {"aspirin": (1, 1, 1, 2), "codeine": (1, 1, 1, 2), "warfarin": (0, 3, 2, 1), "rare": (0, 3, 0, 4)}


def test_safety_signals(spark):
    seen = table(spark, ("encounter_id", "medication_description"),
                 [("v1", "aspirin"), ("v1", "Aspirin"), ("v2", "aspirin"), ("v3", "codeine"), ("v4", "24 HR")])
    found = table(spark, ("encounter_id", "code"), [("v1", "bleed"), ("v1", "bleed"), ("v3", "bleed"), ("v2", "fall"), ("elsewhere", "fall")])
    got = {tuple(r) for r in ingredients.safety_signals(seen, found).collect()}
    assert got == {("aspirin", "bleed", 1, 2, 2, 4, 1.0), ("codeine", "bleed", 1, 1, 2, 4, 3.0), ("aspirin", "fall", 1, 2, 1, 4, None)}


def test_allergy_conflicts(spark):
    columns = ("id", "patient_id", "category", "description", "start", "stop", "severity1", "severity2")
    recorded = table(spark, columns, [
        (1, "p", "medication", "Penicillin V (substance)", "2020-01-10", "2020-02-01", "MILD", "SEVERE"),
        (2, "p", "food", "Penicillin", "2020-01-01", None, None, None),
        (3, "p", None, "Penicillin", "2020-01-01", None, None, None),
        (4, "q", "medication", "Aspirin", "2020-01-01", None, None, None),
    ], dates=("start", "stop"))
    days = ("2020-01-09 23:59:59", "2020-01-10 00:00:00", "2020-02-01 23:00:00", "2020-02-02 00:00:00")
    fills = meds(spark, *[("p", "24 HR PENICILLIN V 250 MG", d, None) for d in days], ("q", "aspirin 81 MG", "2021-01-01", None))
    got = {(r.allergy_id, r.medication_id, r.severity) for r in allergies.allergy_conflicts(recorded, fills).collect()}
    assert got == {(1, 2, "SEVERE"), (1, 3, "SEVERE"), (4, 5, None)}


def encounters(spark, *rows):
    return table(spark, ("id", "patient_id", "encounterclass", "start"), [(f"v{k}", *r) for k, r in enumerate(rows)], times=("start",))


def test_repeated_fills_are_one_drug(spark):
    fills = meds(spark, ("p", "a", "2020-01-01", None), ("p", "a", "2020-01-01", None), ("p", "b", "2020-01-01", None))
    row = exposure.distinct_drugs(encounters(spark, ("p", "inpatient", "2020-03-01")), fills).first()
    assert (row.concurrent_medication_count, row.distinct_drug_count) == (3, 2)


def test_first_use_baseline(spark):
    people = table(spark, ("id", "gender", "birthdate"), [("p", "F", "1960-03-02"), ("q", "M", "1960-03-01")], dates=("birthdate",))
    fills = meds(spark, ("p", "warfarin", "2020-03-01 09:00:00", None), ("p", "warfarin", "2021-01-01", None), ("q", "aspirin", "2020-03-01", None), ("q", "other", "2000-01-01", None))
    stays = encounters(spark, *[("p", "inpatient", d) for d in ("2019-03-01", "2019-03-02", "2020-02-29 23:00:00", "2020-03-01")])
    found = table(spark, ("patient_id", "code", "start"), [("p", "x", "2020-02-29"), ("p", "x", "2020-02-29"), ("p", "y", "2020-03-01")], dates=("start",))
    values = spark.createDataFrame([
        (1, "p", "2020-02-01 08:00:00", 120.0), (2, "p", "2020-02-01 08:00:00", 130.0), (3, "p", "2020-02-02 08:00:00", None), (4, "p", "2020-03-01 08:00:00", 150.0),
    ], "id long, patient_id string, date string, value_numeric double").withColumn("date", F.col("date").cast("timestamp_ntz"))
    got = {tuple(r) for r in cohorts.first_use_baseline(people, stays, fills, found, values).collect()}
    day = dt.date(2020, 3, 1)
    assert got == {("p", "anticoagulant", day, "F", 59, 2, 1, 130.0), ("q", "NSAID", day, "M", 60, 0, 0, None)}


def test_hospital_visit_rates(spark):
    """Ten observed days; two overlapping fills cover the 2nd to the 5th, and one lies outside."""
    visits = encounters(spark, *[("p", c, f"2020-01-{d:02d} 10:00:00") for c, d in (
        ("ambulatory", 1), ("inpatient", 1), ("emergency", 2), ("inpatient", 5), ("inpatient", 6), ("ambulatory", 10))])
    fills = meds(spark, ("p", "warfarin", "2020-01-01", "2020-01-04"), ("p", "warfarin", "2020-01-02", "2020-01-05"), ("p", "warfarin", "2020-01-02", "2020-01-05"),
                 ("p", "warfarin", "2019-01-01", "2019-02-01"), ("p", "aspirin", "2019-01-01", None), ("unseen", "aspirin", "2019-01-01", None))
    got = {r.drug_class: tuple(r)[1:] for r in cohorts.hospital_visit_rates(visits, fills).collect()}
    assert got["anticoagulant"] == (1, 4, 6, 2, 2, pytest.approx((2 / 4) / (2 / 6)))
    assert got["NSAID"] == (2, 10, 0, 4, 0, None)

"""Headline figures and polypharmacy tiers on rows made up for the tests, with expected values."""

from __future__ import annotations

import pytest

from rxlens.plans import exposure, summaries
from test_cohort_analyses import encounters, meds, table


@pytest.fixture(scope="module")
def adherence(spark):
    """Four drug histories of three patients; two have one gap length."""
    rows = [("p", "F", "b", 5, 31, "non-adherent"), ("p", "F", "a", 9, 31, "non-adherent"), ("q", "M", "a", 6, 30, "adherent"), ("r", "F", "c", 5, 400, "non-adherent")]
    return spark.createDataFrame(rows, "patient_id string, gender string, medication string, total_fills long, max_gap_days int, adherence_status string")


@pytest.fixture(scope="module")
def events(spark):
    """Visits with 4, 5, 9 and 10 medications active, and one with none."""
    stays = encounters(spark, *[(f"p{n}", c, "2020-05-01 10:00:00") for n, c in ((4, "inpatient"), (5, "emergency"), (9, "inpatient"), (10, "inpatient"), (0, "inpatient"), (10, "ambulatory"))])
    people = table(spark, ("id", "gender"), [(f"p{n}", "F") for n in (0, 4, 5, 9, 10)])
    fills = meds(spark, *[(f"p{n}", f"drug {k}", "2020-05-01 10:00:00", None) for n in (4, 5, 9, 10) for k in range(n)])
    return exposure.adverse_events(stays, fills, people)


@pytest.fixture(scope="module")
def pairs(spark):
    rows = [("p", "NSAID", "anticoagulant", "Increased bleeding risk"), ("p", "anticoagulant", "NSAID", "Increased bleeding risk"),
            ("q", "antiplatelet", "NSAID", "Increased bleeding risk"), ("q", "opioid", "benzodiazepine", "Increased respiratory depression risk")]
    return table(spark, ("patient_id", "drug_class_a", "drug_class_b", "interaction_risk"), rows)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_tiers_begin_at_five_and_ten(events):
    got = {(r.patient_id, r.concurrent_medication_count, r.severity) for r in events.collect()}
    assert got == {("p4", 4, "low"), ("p5", 5, "polypharmacy"), ("p9", 9, "polypharmacy"), ("p10", 10, "excessive polypharmacy")}


def test_adverse_event_figures(events):
    assert rows(summaries.adverse_event_overview(events)) == [(4, 28, 10)]
    assert rows(summaries.events_by(events, "encounterclass")) == [("emergency", 1), ("inpatient", 3)]
    assert rows(summaries.events_by(events, "severity")) == [("excessive polypharmacy", 1), ("low", 1), ("polypharmacy", 2)]
    assert [tuple(r) for r in summaries.implicated_drugs(events, 5).collect()] == [(f"drug {k}", 4) for k in range(4)] + [("drug 4", 3)]


def test_adherence_figures(adherence):
    assert rows(summaries.adherence_overview(adherence)) == [(4, 3, 1, 3, 2, 400)]
    top = summaries.longest_gaps(adherence, 3)
    assert [(r["rank"], r.patient_id, r.medication, r.max_gap_days) for r in top.orderBy("rank").collect()] == [(1, "r", "c", 400), (2, "p", "a", 31), (3, "p", "b", 31)]
    assert [tuple(r) for r in summaries.nonadherence_by_drug(adherence, 2).collect()] == [("a", 1), ("b", 1)]


def test_interaction_figures(spark, pairs):
    assert rows(summaries.interactions_by_risk(pairs)) == [("Increased bleeding risk", 3, 2), ("Increased respiratory depression risk", 1, 1)]
    assert rows(summaries.interaction_overview(pairs)) == [(4, 2)]
    by_rule = {(r.class_a, r.class_b): (r.pairs, r.patients) for r in summaries.interactions_by_rule(spark, pairs).collect()}
    assert by_rule == {("anticoagulant", "NSAID"): (2, 1), ("antiplatelet", "NSAID"): (1, 1), ("ACE_inhibitor", "NSAID"): (0, 0),
                       ("benzodiazepine", "opioid"): (1, 1), ("calcium_channel_blocker", "statin"): (0, 0)}


def test_patient_summary_joins_all_three(spark, adherence, events, pairs):
    people = table(spark, ("id", "gender"), [(p, "F") for p in ("p", "q", "r", "p4", "p5", "p9", "p10", "unseen")])
    got = {r.patient_id: r.asDict() for r in summaries.patient_safety_summary(adherence, events, pairs, people).collect()}
    assert set(got) == {"p", "q", "r", "p4", "p5", "p9", "p10"}
    columns = ("adherence_pairs", "nonadherent_pairs", "flagged_encounters", "max_concurrent", "interaction_pairs")
    assert [got["p"][c] for c in columns] == [2, 2, 0, None, 2]
    assert [got["q"][c] for c in columns] == [1, 0, 0, None, 2]
    assert [got["p10"][c] for c in columns] == [0, 0, 1, 10, 0]

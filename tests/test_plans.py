"""Plan shape and ordering of the three analyses."""

from __future__ import annotations

import pytest

from rxlens import jobs

ANALYSES = ["medication_adherence", "adverse_events", "drug_interactions", "overlapping_medications"]


@pytest.mark.parametrize("name", ANALYSES)
def test_no_cartesian_nested_loop_or_python(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_sorted_outputs(spark, data_root):
    src = f"{data_root}/sf0.01"
    gaps = [r.max_gap_days for r in jobs.medication_adherence(spark, src).collect()]
    assert gaps == sorted(gaps, reverse=True)
    events = [(-r.concurrent_medication_count, r.encounter_start) for r in jobs.adverse_events(spark, src).collect()]
    assert events == sorted(events)
    pairs = [(r.interaction_risk, r.patient_id) for r in jobs.drug_interactions(spark, src).collect()]
    assert pairs == sorted(pairs)


@pytest.mark.parametrize("name,pushed", [
    ("encounter_exposure", "In(encounterclass"),
    ("check_height", "EqualTo(code,8302-2)"),
    ("check_missing_units", "In(category"),
])
def test_value_filters_reach_the_scan(spark, data_root, name, pushed):
    plan = getattr(jobs, name)(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert pushed in plan

"""Prescription cascades against a loop over all starts of rows made up for the test."""

from __future__ import annotations

import random

import pytest

from rxlens.plans.cascades import prescription_cascades
from test_cohort_analyses import meds
from test_treatment_analyses import day


def test_equals_a_loop_over_all_starts(spark):
    chance = random.Random(9)
    fills = [(f"p{chance.randint(0, 15)}", chance.choice(["a", "B 5 MG", "c / d", "e"]), chance.choice((0, 1, 30, 365, 366, 800))) for _ in range(60)]
    starts = {}
    for p, d, n in fills:
        for name in d.lower().replace(" 5 mg", "").split(" / "):
            starts.setdefault(name, {})[p] = min(n, starts.get(name, {}).get(p, n))
    expected = {}
    for a in starts:
        for b in starts:
            own = [starts[b][p] - starts[a][p] for p in starts[a] if p in starts[b]]
            every = [y - x for x in starts[a].values() for y in starts[b].values()]
            first, second, first_all, second_all = (sum(1 <= s * n <= 365 for n in x) for x in (own, every) for s in (1, -1))
            if a < b and first + second:
                ratio, usual = first / second if second else None, first_all / second_all if second_all else None
                expected[a, b] = (first, second, ratio, usual, ratio / usual if ratio is not None and usual else None)
    rows = meds(spark, *[(p, d, day(n), None) for p, d, n in fills + fills[:9]])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in prescription_cascades(rows).collect()}
    assert set(got) == set(expected) and len(got) > 5
    for pair, values in expected.items():
        assert got[pair] == pytest.approx(values), pair
    assert prescription_cascades(rows.where("false")).count() == 0

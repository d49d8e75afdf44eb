"""Supply, persistence, rule tables, matching and combinations on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rxlens import jobs
from rxlens.plans import matching, persistence, supply
from rxlens.plans.combinations import drug_combinations
from rxlens.plans.interactions import drug_class
from rxlens.plans.rule_tables import classes_by_rules, interactions_by_rules
from rxlens.sources.loaders import open_tables
from test_cohort_analyses import encounters, meds, table

TABLET = "drug Oral Tablet"


def day(n):
    return str(dt.date(2019, 12, 1) + dt.timedelta(days=n))


def test_supply_equals_a_count_day_by_day(spark):
    """Random fills over a turn of the year: repeated, empty, inverted and open-ended ones among them."""
    chance = random.Random(4)
    fills = []
    for p in range(60):
        for _ in range(chance.randint(4, 12)):
            start = chance.randint(0, 90)
            stop = None if chance.random() < 0.03 else start + chance.randint(-3, 25)
            fills += [(f"p{p}", start, stop)] * chance.choice((1, 1, 1, 2))
    rows = meds(spark, *[(p, TABLET, day(a), None if b is None else day(b)) for p, a, b in fills])
    expected = {}
    for p in {f[0] for f in fills}:
        own = {f for f in fills if f[0] == p}
        first, last = min(f[1] for f in own), max(f[1] for f in own)
        stock = covered = 0
        for today in range(first, last):
            stock += sum(10**6 if b is None else max(b - a, 0) for _, a, b in own if a == today)
            covered, stock = covered + (stock > 0), max(stock - 1, 0)
        if len(own) >= 5 and last > first:
            expected[p] = (len(own), last - first, covered)
    got = {r.patient_id: (r.fills, r.period_days, r.covered_days) for r in supply.days_covered(rows).collect()}
    assert got == expected and len(got) > 40


def test_persistence_with_censoring(spark):
    """Follow-up ends on day 200 for all but one patient, who dies on day 50."""
    people = table(spark, ("id", "deathdate"), [(p, day(50) if p == "dies" else None) for p in ("short", "gap", "edge", "long", "open", "dies", "x")], dates=("deathdate",))
    rows = meds(spark, ("short", TABLET, day(0), day(10)), ("gap", TABLET, day(0), day(20)), ("gap", TABLET, day(51), day(190)),
                ("edge", TABLET, day(0), day(170)), ("long", TABLET, day(0), day(30)), ("long", TABLET, day(60), day(90)), ("long", TABLET, day(100), day(110)),
                ("open", TABLET, day(150), None), ("dies", TABLET, day(0), day(40)), ("dies", "other Oral Tablet", day(60), day(70)), ("x", "cream", day(200), None))
    treated = persistence.treatments(rows, people)
    got = {r.patient_id: (r.duration, r.discontinued) for r in treated.collect()}
    assert got == {"short": (10, True), "gap": (20, True), "edge": (170, False), "long": (110, True), "open": (50, False), "dies": (40, False)}
    shares = [tuple(r)[1:] for r in persistence.persistence(treated).orderBy("day").collect()]
    assert shares == [(10, 6, 1, pytest.approx(5 / 6)), (20, 5, 1, pytest.approx(4 / 6)), (110, 2, 1, pytest.approx(2 / 6))]


def test_log_rank_by_hand(spark):
    """Two of a end on days 1 and 3, one of b on day 2 and one is censored on day 3. Blocks of one code."""
    rows = spark.createDataFrame([("a", 1, True), ("a", 3, True), ("b", 2, True), ("b", 3, False), ("c", 5, False)], "code string, duration int, discontinued boolean")
    got = {(r.code_a, r.code_b): tuple(r)[2:] for r in persistence.persistence_comparison(rows, block=1).collect()}
    expected = 2 / 4 + 1 / 3 + 1 / 2
    spread = 1 / 4 + 2 / 9 + 1 / 4
    assert got[("a", "b")] == (2, pytest.approx(expected), pytest.approx((2 - expected) ** 2 / spread))
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")}
    assert persistence.persistence_comparison(rows.where("false")).count() == 0


def test_first_matching_rule(spark):
    chance = random.Random(2)
    texts = ["".join(chance.choices("abÉ 1", k=chance.randint(0, 9))) for _ in range(300)]
    rules = [("".join(chance.choices("ABé 1", k=chance.randint(0, 7))), f"c{k}") for k in range(200)]
    expected = {}
    for t in texts:
        found = [c for r, c in rules if r and r.lower() in t.lower()]
        if found:
            expected[t] = found[0]
    table_ = spark.createDataFrame([(k, r, c) for k, (r, c) in enumerate(rules)], "position long, text string, drug_class string")
    got = classes_by_rules(spark.createDataFrame([(t,) for t in [*texts, None]], "description string"), table_)
    assert dict(map(tuple, got.collect())) == expected and 50 < len(expected) < len(set(texts))


def test_interactions_by_rules_hold_in_either_order(spark):
    classes = spark.createDataFrame([(1, "warf", "a"), (2, "ibu", "b"), (3, "warfarin", "late")], "position long, text string, drug_class string")
    risks = spark.createDataFrame([("b", "a", "bleeding"), ("a", "b", "worse"), ("a", "a", "twice")], "class_a string, class_b string, interaction_risk string")
    rows = meds(spark, ("p", "Warfarin", day(0), day(9)), ("p", "ibuprofen", day(9), None), ("p", "ibuprofen", day(10), None), ("p", "warfarin", day(5), day(6)), ("q", "warfarin", day(0), None))
    got = {tuple(r) for r in interactions_by_rules(rows, classes, risks).collect()}
    assert got == {("p", 1, 2, "a", "b", "bleeding"), ("p", 1, 4, "a", "a", "twice")}


def test_visits_are_matched_without_replacement(spark):
    """Groups of two rows, so that numbers go on from group to group."""
    people = table(spark, ("id", "gender", "birthdate"), [("f", "F", "1960-06-01"), ("g", "F", "1961-06-01"), ("m", "M", "1960-06-01"), ("n", None, "1960-06-01")], dates=("birthdate",))
    stays = encounters(spark, *[(p, c, f"2020-0{k}-01") for p in "fgmn" for c in ("inpatient", "emergency") for k in range(1, 8)], ("f", "ambulatory", "2020-01-01"))
    fills = meds(spark, ("f", "warfarin", "2020-03-01", None), ("m", "warfarin", "2020-07-01", None), ("n", "warfarin", "2020-02-01", "2020-02-02"), ("g", "aspirin", "2019-01-01", None))
    visits = matching.exposed_visits(stays, fills, people).cache()
    pairs = matching.matched_visits(visits, group_rows=2).collect()
    rows = {(r.drug_class, r.encounter_id): r for r in visits.collect()}
    assert len(rows) == 56 * 8
    sides = Counter((r.drug_class, r.encounterclass, r.gender, r.age_decade, r.exposed) for r in rows.values())
    expected = {k[:4]: min(n, sides[(*k[:4], False)]) for k, n in sides.items() if k[4] and sides[(*k[:4], False)]}
    assert Counter((r.drug_class, r.encounterclass, r.gender, r.age_decade) for r in pairs) == expected and len(expected) > 4
    used = [(r.drug_class, i) for r in pairs for i in (r.exposed_encounter_id, r.unexposed_encounter_id)]
    assert len(used) == len(set(used))
    for r in pairs:
        on, off = rows[r.drug_class, r.exposed_encounter_id], rows[r.drug_class, r.unexposed_encounter_id]
        assert on.exposed and not off.exposed and all(on[c] == off[c] == r[c] for c in matching.SHARED)
    balance = {(r.stage, r.exposed): r for r in matching.matching_balance(visits, matching.matched_visits(visits)).where("drug_class = 'anticoagulant'").collect()}
    assert balance["after", True].visits == balance["after", False].visits == sum(r.drug_class == "anticoagulant" for r in pairs)
    assert balance["after", True].share_women == balance["after", False].share_women


def test_combinations_equal_all_subsets_at_all_moments(spark):
    chance = random.Random(7)
    names = ["a", "B", "c", "d", "e / f"]
    fills = [(f"p{p}", chance.choice(names), s := chance.randint(0, 20), None if chance.random() < 0.1 else s + chance.randint(-2, 15)) for p in range(12) for _ in range(9)]
    takers = {}
    for p in {f[0] for f in fills}:
        own = [f for f in fills if f[0] == p]
        for moment in range(60):
            active = {x for _, d, a, b in own if a <= moment and (b is None or moment <= b) for x in d.lower().split(" / ")}
            for size in range(3, len(active) + 1):
                for s in combinations(sorted(active), size):
                    takers.setdefault(s, set()).add(p)
    expected = {s: len(who) for s, who in takers.items() if len(who) >= 0.3 * 12}
    rows = meds(spark, *[(p, d, day(a), None if b is None else day(b)) for p, d, a, b in fills])
    got = {tuple(r.ingredients): r.patients for r in drug_combinations(rows, 0.3).collect()}
    assert got == expected and max(map(len, got)) > 3
    assert drug_combinations(rows.where("false")).count() == 0


def test_fixed_rules_as_a_table_give_the_fixed_classes(spark, data_root):
    from rxlens.plans.interactions import ingredients

    drugs = open_tables(spark, f"{data_root}/odd").medications
    rules = spark.createDataFrame([(k, t, c) for k, (t, c) in enumerate(ingredients())], "position long, text string, drug_class string")
    fixed = drugs.select("description", drug_class().alias("drug_class")).where("drug_class is not null").distinct()
    assert {tuple(r) for r in classes_by_rules(drugs, rules).collect()} == {tuple(r) for r in fixed.collect()}


def test_jobs_run_on_odd_tables(spark, data_root):
    assert jobs.matched_visits(spark, f"{data_root}/odd").count() > 0
    assert jobs.matching_balance(spark, f"{data_root}/odd").count() > 0
    assert jobs.drug_combinations(spark, f"{data_root}/odd").where(F.size("ingredients") >= 3).count() > 0

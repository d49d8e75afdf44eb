"""The three analyses and the value rules on a few hand-written rows (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F

from rxlens import jobs
from rxlens.functions.parse import parse_or_fail_sql, read_decimal_number
from rxlens.functions.text import double_text, timestamp_text
from rxlens.operators.constraints import money_overflow
from rxlens.operators.intervals import overlapping_pairs
from rxlens.plans import adherence, exposure, interactions, refresh, summaries
from rxlens.sources.loaders import Tables

MEDS = "id long, patient_id string, encounter_id string, code string, description string, start timestamp_ntz, stop timestamp_ntz"


def meds(spark, rows):
    df = spark.createDataFrame([(k, *r) for k, r in enumerate(rows, 1)], MEDS.replace("timestamp_ntz", "string"))
    return df.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("start", "stop")})


def patients(spark, *ids):
    return spark.createDataFrame([(i, "F") for i in ids], "id string, gender string")


def fills(patient, gap_days, descriptions=("drug 5 MG Oral Tablet",), count=5, open_fill=None):
    """One-day fills of one code: the second follows ``gap_days`` after the first, the others after 20 days."""
    rows, start = [], dt.datetime(2020, 1, 1, 8)
    for k in range(count):
        stop = start + dt.timedelta(1)
        rows.append((patient, "e", "7", descriptions[k % len(descriptions)], str(start), None if k == open_fill else str(stop)))
        start = stop + dt.timedelta(20 if k else gap_days)
    return rows


def test_lapses_in_treatment(spark):
    two_names = ("drug 5 MG Oral Tablet", "Drug 5 MG ORAL TABLET")
    rows = fills("exactly", 30) + fills("longer", 31) + fills("few", 200, count=4)
    # No gap follows an open-ended fill; one code's fills follow each other under any description.
    rows += fills("open", 200, count=6, open_fill=0) + fills("names", 20, two_names, count=10)
    got = adherence.adherence(meds(spark, rows), patients(spark, "exactly", "longer", "few", "open", "names")).collect()
    assert sorted((r.patient_id, r.total_fills, r.max_gap_days, r.adherence_status) for r in got) == [
        ("exactly", 5, 30, "adherent"), ("longer", 5, 31, "non-adherent"), ("names", 5, 20, "adherent"),
        ("names", 6, 20, "adherent"), ("open", 5, 20, "adherent"),
    ]


def test_polypharmacy_counts(spark):
    """4, 5, 9 and 10 active drugs; the visit's own prescription and one that stopped before don't count."""
    rows, visits = [], []
    for n in (4, 5, 9, 10):
        visits.append((f"v{n}", f"p{n}", "inpatient", "2020-05-01 10:00:00"))
        rows += [(f"p{n}", "other", str(k), f"drug {k}", "2020-01-01 00:00:00", None if k % 2 else "2020-05-01 10:00:00") for k in range(n)]
        rows += [(f"p{n}", f"v{n}", "own", "own", "2020-05-01 10:00:00", None), (f"p{n}", "other", "old", "old", "2020-01-01 00:00:00", "2020-05-01 09:59:59")]
    encounters = spark.createDataFrame(visits, "id string, patient_id string, encounterclass string, start string").withColumn("start", F.col("start").cast("timestamp_ntz"))
    got = exposure.exposures(encounters, meds(spark, rows)).groupBy("encounter_id").count().collect()
    assert dict(map(tuple, got)) == {"v4": 4, "v5": 5, "v9": 9, "v10": 10}


def test_interacting_prescriptions(spark):
    rows = [
        ("touch", "e", "1", "Warfarin 5 MG", "2020-01-01 00:00:00", "2020-02-01 00:00:00"),
        ("touch", "e", "2", "Ibuprofen 200 MG", "2020-02-01 00:00:00", None),
        ("apart", "e", "1", "warfarin", "2020-01-01 00:00:00", "2020-02-01 00:00:00"),
        ("apart", "e", "2", "naproxen", "2020-02-01 00:00:01", None),
        ("both", "e", "3", "hydrocodone / ibuprofen", "2020-01-01 00:00:00", None),
        ("both", "e", "1", "WARFARIN", "2020-03-01 00:00:00", "9999-12-31 00:00:00"),
        ("both", "e", "4", "diazepam", "2020-03-01 00:00:00", None),
    ]
    got = interactions.interactions(spark, meds(spark, rows), patients(spark, "touch", "apart", "both")).collect()
    assert [(r.patient_id, r.drug_class_a, r.drug_class_b, r.interaction_risk) for r in got] == [
        ("both", "NSAID", "anticoagulant", "Increased bleeding risk"),
        ("touch", "anticoagulant", "NSAID", "Increased bleeding risk"),
    ]


def test_a_stop_before_the_start_leaves_no_overlap(spark):
    rows = [("p", "e", "1", "warfarin", "2020-01-01 00:00:00", None), ("p", "e", "2", "aspirin", "2020-03-01 00:00:00", "2020-02-01 00:00:00")]
    row = interactions.interaction_overlaps(spark, meds(spark, rows)).first()
    assert row.overlap_start is not None and row.overlap_end is None and row.overlap_days is None


def test_a_far_stop_date_copies_no_row_past_the_last_beginning(spark):
    df = meds(spark, [("p", "e", str(k), "x", f"2020-0{k}-01 00:00:00", "9999-12-31 00:00:00" if k == 1 else None) for k in range(1, 7)])
    rows = df.select("patient_id", "id", "start", "stop")
    pairs = overlapping_pairs(rows, rows, ["patient_id"], "id", "start", "stop", bin_days=1)
    assert pairs.count() == 15
    spread = [line for line in pairs._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Generate explode" in line]
    assert len(spread) == 1 and "least(" in spread[0]  # later rows are not repeated


def test_rankings_by_ingredient(spark):
    df = spark.createDataFrame([("a", "Lisinopril 10 MG", "non-adherent"), ("b", "lisinopril 20 MG", "non-adherent"), ("b", "other", "non-adherent")],
                               "patient_id string, medication string, adherence_status string")
    named = summaries.by_ingredient(df, "medication", ["lisinopril", "aspirin"])
    assert [tuple(r) for r in summaries.nonadherence_by_drug(named, column="ingredient").collect()] == [("lisinopril", 2)]
    events = summaries.by_ingredient(df.withColumnRenamed("medication", "medication_description"), "medication_description", ["lisinopril"])
    assert [tuple(r) for r in summaries.implicated_drugs(events, column="ingredient").collect()] == [("lisinopril", 2)]


def test_doubles_keep_all_digits(spark):
    expected = {-0.00012345678901234567: "-0.00012345678901234567", 1e-20: "0." + "0" * 19 + "1", 1e20: "1" + "0" * 20 + ".0", 12345678.5: "12345678.5",
                -1e7: "-10000000.0", 1.25: "1.25", 1.2345678912345e9: "1234567891.2345", 5e-4: "0.0005"}
    df = spark.createDataFrame([(x,) for x in expected], "x double")
    assert {r.x: r.t for r in df.select("x", double_text(F.col("x")).alias("t")).collect()} == expected


def test_times_do_not_depend_on_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select timestamp_ntz'2020-03-08 02:30:00' as t")
        assert df.select(timestamp_text(F.col("t"))).first()[0] == "2020-03-08 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_unreadable_dates_and_huge_numbers(spark):
    df = spark.createDataFrame([("2020-01-01",)], "d string")
    assert str(df.select(F.expr(parse_or_fail_sql("d", "date", "x"))).first()[0]) == "2020-01-01"
    with pytest.raises(Exception, match="unreadable date"):
        spark.createDataFrame([("2020-01-01 garbage",)], "d string").select(F.expr(parse_or_fail_sql("d", "date", "x"))).collect()
    money = spark.createDataFrame([("1e40",), ("100000000",), ("99999999.99",), ("NaN",), (None,)], "income string")
    assert [tuple(r) for r in money_overflow(money, ["income"]).collect()] == [("income", 2)]
    assert money.select(read_decimal_number(F.lit("1e400"))).first()[0] is None


def test_quality_report_says_what_it_counted(spark, data_root, caplog):
    logging.getLogger("rxlens.quality").setLevel(logging.NOTSET)
    jobs.quality_report(spark, f"{data_root}/sf0.001")
    assert "TOTAL" in caplog.text and "without reason code" in caplog.text


def test_csv_deliveries_run_like_parquet(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    for name in ("patient", "encounter", "medication", "observation", "condition", "careplan", "allergy"):
        spark.read.parquet(f"{source}/{name}_extract.parquet").coalesce(1).write.option("header", True).option("escape", '"').csv(f"{tmp_path}/{name}_extract.csv")
    delivery = Tables(spark, str(tmp_path), fmt="csv")
    for job in (jobs.medication_adherence, jobs.full_refresh):
        assert sorted(map(tuple, job(spark, delivery).collect())) == sorted(map(tuple, job(spark, source).collect()))


def test_refresh_reports_all_key_violations(spark, data_root):
    tables = {n: Tables(spark, f"{data_root}/sf0.001").table(n) for n in ("patients", "encounters", "conditions", "medications", "observations", "careplans", "allergies")}
    tables["patients"] = tables["patients"].unionByName(tables["patients"].limit(3))
    found = refresh.constraint_findings(tables, spark.read.parquet(f"{data_root}/sf0.001/patient_extract.parquet"))
    assert found["primary_key"] == 3

"""Checks fire with their exact messages; rates, log and score agree; refresh is all-or-nothing."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from rxlens import jobs
from rxlens.functions.text import double_text
from rxlens.plans import quality as Q
from rxlens.plans.refresh import ConstraintViolation
from rxlens.plans.store import latest_run, read_published
from rxlens.sources.loaders import Tables


def test_double_text_never_uses_exponents(spark):
    df = spark.createDataFrame([(1734.0,), (1e7,), (-12.5,), (123456789.125,), (0.0001,), (301.0,)], "v double")
    got = [r[0] for r in df.select(double_text(F.col("v"))).collect()]
    assert got == ["1734.0", "10000000.0", "-12.5", "123456789.125", "0.0001", "301.0"]


def _tables(spark):
    # Made-up records exercising every check once.
    patients = spark.createDataFrame(
        [("p1", dt.date(1900, 1, 1), dt.date(2025, 6, 1), None, None, None),
         ("p2", dt.date(1990, 1, 1), dt.date(1980, 1, 1), "-1520.05", None, "5.00"),
         ("p3", dt.date(1950, 1, 1), None, "10.00", "-3.00", "-4.00")],
        "id string, birthdate date, deathdate date, income string, healthcare_expenses string, healthcare_coverage string",
    ).select(
        "id", "birthdate", "deathdate",
        *[F.col(c).cast("decimal(10,2)").alias(c) for c in ("income", "healthcare_expenses", "healthcare_coverage")],
    )
    encounters = spark.createDataFrame(
        [("e1", "p1", dt.datetime(2025, 6, 1, 23, 0), dt.datetime(2025, 6, 1, 22, 0)),
         ("e2", "p1", dt.datetime(2025, 6, 2, 0, 0), None)],
        "id string, patient_id string, start timestamp_ntz, stop timestamp_ntz",
    )
    observations = spark.createDataFrame(
        [(1, "laboratory", "1-1", "Lab", None, None), (2, "vital-signs", "8302-2", "Body Height", 1e7, "cm"),
         (3, "vital-signs", "8302-2", "Body Height", 300.0, None), (4, "survey", "72514-3", "Pain", 11.0, "{score}"),
         (5, "survey", "72514-3", "Pain", None, None)],
        "id bigint, category string, code string, description string, value_numeric double, units string",
    )
    span = "id bigint, start date, stop date"
    return {
        "patients": patients,
        "encounters": encounters,
        "observations": observations,
        "conditions": spark.createDataFrame([(1, dt.date(2020, 1, 2), dt.date(2020, 1, 1))], span),
        "careplans": spark.createDataFrame([("c1", dt.date(2020, 1, 2), dt.date(2020, 1, 2))], "id string, start date, stop date"),
        "medications": spark.createDataFrame(
            [(7, dt.datetime(2020, 1, 2, 8, 0), dt.datetime(2020, 1, 2, 7, 59, 59))],
            "id bigint, start timestamp_ntz, stop timestamp_ntz",
        ),
        "allergies": spark.createDataFrame([(1,)], "id bigint"),
    }


def test_every_check_message(spark):
    got = {(r.check_name, r.table_name, r.record_id): r.issue_description for r in Q.issues(_tables(spark)).collect()}
    assert got == {
        ("missing_units_on_measurement", "observations", "1"): "Lab/vital-sign observation (1-1 - Lab) has no units recorded",
        ("missing_units_on_measurement", "observations", "3"):
            "Lab/vital-sign observation (8302-2 - Body Height) has no units recorded",
        ("implausible_height", "observations", "2"): "Body Height value 10000000.0 cm is outside 0-300cm",
        ("implausible_pain_severity", "observations", "4"): "Pain severity value 11.0 is outside the 0-10 scale",
        ("deathdate_before_birthdate", "patients", "p2"): "Deathdate (1980-01-01) is before birthdate (1990-01-01)",
        ("implausible_age_at_death", "patients", "p1"): "Age at death is 125.4 years",
        ("negative_dollar_amount", "patients", "p2"): "income is negative (-1520.05)",
        ("negative_dollar_amount", "patients", "p3"): "healthcare_expenses is negative (-3.00)",
        ("stop_before_start", "conditions", "1"): "Stop (2020-01-01) is before start (2020-01-02)",
        ("stop_before_start", "medications", "7"): "Stop (2020-01-02 07:59:59) is before start (2020-01-02 08:00:00)",
        ("stop_before_start", "encounters", "e1"): "Stop (2025-06-01 22:00:00) is before start (2025-06-01 23:00:00)",
        ("encounter_after_death", "encounters", "e2"): "Encounter start (2025-06-02) is after patient deathdate (2025-06-01)",
    }


def test_rates_log_and_score_agree(spark, data_root):
    tables = Tables(spark, f"{data_root}/sf0.01")
    rates = {(r.check_name, r.table_name): r for r in Q.check_rates(tables).collect()}
    assert len(rates) == 11
    issues = Q.issues(tables).groupBy("check_name", "table_name").count().collect()
    for r in issues:
        assert rates[(r.check_name, r.table_name)].violations == r["count"]
    total_violations = sum(r.violations for r in rates.values())
    score = Q.quality_score(Q.row_counts(tables), Q.check_rates(tables)).first()
    assert score.total_violations == total_violations
    counts = {r.table_name: r.row_count for r in Q.row_counts(tables).collect()}
    assert counts["TOTAL"] == sum(v for k, v in counts.items() if k != "TOTAL") == score.total_rows


def test_validation_log_is_stamped_and_replaced(spark, data_root, tmp_path):
    run_ts = dt.datetime(2026, 1, 2, 3, 4, 5)
    first = jobs.validation_log(spark, f"{data_root}/sf0.01", str(tmp_path), run_ts)
    second = jobs.validation_log(spark, f"{data_root}/sf0.01", str(tmp_path), run_ts)
    assert {r.detected_at for r in first.collect()} == {run_ts}
    cols = ["check_name", "table_name", "record_id", "issue_description"]
    assert sorted(first.select(*cols).collect()) == sorted(second.select(*cols).collect())
    assert first.select("id").distinct().count() == first.count()


def test_refresh_publishes_and_reruns_identically(spark, data_root):
    root = tempfile.mkdtemp(prefix="rxlens-refresh-")
    counts = {r.table_name: r.row_count for r in jobs.full_refresh(spark, f"{data_root}/sf0.001", root).collect()}
    first_run = latest_run(spark, root)
    meds1 = read_published(spark, root, "medications")
    assert counts["medications"] == meds1.count()
    jobs.full_refresh(spark, f"{data_root}/sf0.001", root)
    assert latest_run(spark, root) != first_run
    meds2 = read_published(spark, root, "medications")
    assert sorted(meds1.collect()) == sorted(meds2.collect())


def test_refresh_with_violations_writes_nothing(spark, data_root):
    src = tempfile.mkdtemp(prefix="rxlens-bad-src-")
    root = tempfile.mkdtemp(prefix="rxlens-bad-dst-")
    base = f"{data_root}/sf0.001"
    for name in ["patient_extract", "encounter_extract", "condition_extract", "medication_extract",
                 "observation_extract", "careplan_extract", "allergy_extract"]:
        df = spark.read.parquet(f"{base}/{name}.parquet")
        if name == "encounter_extract":
            # One made-up orphan visit whose patient does not exist.
            df = df.unionByName(df.limit(1).withColumn("id", F.lit("x" * 36)).withColumn("patient", F.lit("nobody")))
        df.write.parquet(f"{src}/{name}.parquet")
    with pytest.raises(ConstraintViolation, match="foreign_key"):
        jobs.full_refresh(spark, src, root)
    assert latest_run(spark, root) is None

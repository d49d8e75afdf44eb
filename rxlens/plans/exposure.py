"""Adverse-event exposure: medications active when a patient arrives at hospital.

For each inpatient or emergency visit, the patient's medication rows that are active at the
visit's start are listed: started at or before it and not stopped before it, both ends
inclusive at timestamp precision. Rows prescribed at that same visit are left out, and a drug
started during the stay does not count. The number of such rows (not distinct drugs) sets a
polypharmacy tier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlens.operators.intervals import DEFAULT_BIN_DAYS, point_in_interval_join

HOSPITAL_CLASSES = ("inpatient", "emergency")
# Polypharmacy tiers: (lowest count, label), highest first; counts below the last are 'low'.
SEVERITY_TIERS = ((10, "excessive polypharmacy"), (5, "polypharmacy"))
LOW_TIER = "low"


def _exposure_rows(
    encs: DataFrame, meds: DataFrame, classes, bin_days: int, extra: tuple[str, ...] = (),
    latest_from: DataFrame | None = None,
) -> DataFrame:
    visits = encs.where(F.col("encounterclass").isin(*classes)).select(
        F.col("id").alias("encounter_id"),
        "patient_id",
        "encounterclass",
        F.col("start").alias("encounter_start"),
        *extra,
    )
    active = meds.select(
        F.col("id").alias("medication_id"),
        "patient_id",
        F.col("encounter_id").alias("_rx_med_encounter"),
        F.col("code").alias("medication_code"),
        F.col("description").alias("medication_description"),
        F.col("start").alias("_rx_med_start"),
        F.col("stop").alias("_rx_med_stop"),
    )
    # The latest visit time bounds open-ended fills; read it from the encounters alone.
    base = latest_from if latest_from is not None else encs
    latest = base.where(F.col("encounterclass").isin(*classes)).select("start")
    pairs = point_in_interval_join(
        visits, active, "patient_id", "encounter_start", "_rx_med_start", "_rx_med_stop", bin_days, latest
    )
    return pairs.where(F.col("_rx_med_encounter") != F.col("encounter_id"))


def exposures(
    encs: DataFrame,
    meds: DataFrame,
    classes: tuple[str, ...] = HOSPITAL_CLASSES,
    bin_days: int = DEFAULT_BIN_DAYS,
) -> DataFrame:
    """One row per hospital visit and medication row active at its start."""
    return _exposure_rows(encs, meds, classes, bin_days).select(
        "encounter_id",
        "medication_id",
        "patient_id",
        "encounterclass",
        "encounter_start",
        "medication_code",
        "medication_description",
    )


def _with_count(rows: DataFrame) -> DataFrame:
    # One window group per visit: its rows are the visit's own output rows.
    visit = Window.partitionBy("patient_id", "encounter_id")
    return rows.withColumn("concurrent_medication_count", F.count(F.lit(1)).over(visit))


def concurrent_medications(
    encs: DataFrame,
    meds: DataFrame,
    classes: tuple[str, ...] = HOSPITAL_CLASSES,
    bin_days: int = DEFAULT_BIN_DAYS,
) -> DataFrame:
    """Per visit with at least one active medication row: how many rows are active."""
    rows = _exposure_rows(encs, meds, classes, bin_days)
    return rows.groupBy("encounter_id", "patient_id", "encounterclass", "encounter_start").agg(
        F.count(F.lit(1)).alias("concurrent_medication_count")
    )


def distinct_drugs(
    encs: DataFrame,
    meds: DataFrame,
    classes: tuple[str, ...] = HOSPITAL_CLASSES,
    bin_days: int = DEFAULT_BIN_DAYS,
) -> DataFrame:
    """Per visit with an active medication row: active rows, and distinct drug codes among them.

    Repeated fills of one drug raise the first count only.
    """
    rows = _exposure_rows(encs, meds, classes, bin_days)
    return rows.groupBy("encounter_id", "patient_id", "encounterclass", "encounter_start").agg(
        F.count(F.lit(1)).alias("concurrent_medication_count"),
        F.countDistinct("medication_code").alias("distinct_drug_count"),
    )


def severity(count_col: str, tiers=SEVERITY_TIERS, low: str = LOW_TIER):
    expr = None
    for threshold, label in tiers:
        cond = F.col(count_col) >= threshold
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(low)) if expr is not None else F.lit(low)


def adverse_events(
    encs: DataFrame,
    meds: DataFrame,
    patients: DataFrame,
    classes: tuple[str, ...] = HOSPITAL_CLASSES,
    tiers=SEVERITY_TIERS,
    bin_days: int = DEFAULT_BIN_DAYS,
    sort: bool = True,
) -> DataFrame:
    """Exposure rows with the visit's concurrent count, polypharmacy tier and patient gender.

    Gender is joined onto the (few) hospital visits before the interval join, not onto the
    (many) exposure rows. Sorted by count descending, then visit start, when ``sort`` is set.
    """
    visits = encs.join(patients.select(F.col("id").alias("patient_id"), "gender"), "patient_id")
    rows = _with_count(_exposure_rows(visits, meds, classes, bin_days, extra=("gender",), latest_from=encs))
    result = rows.select(
        "patient_id",
        "gender",
        "encounter_id",
        "encounterclass",
        "encounter_start",
        "medication_code",
        "medication_description",
        "concurrent_medication_count",
        severity("concurrent_medication_count", tiers).alias("severity"),
    )
    if sort:
        result = result.orderBy(F.col("concurrent_medication_count").desc(), F.col("encounter_start"))
    return result


def counted_exposures(
    encs: DataFrame,
    meds: DataFrame,
    classes: tuple[str, ...] = HOSPITAL_CLASSES,
    bin_days: int = DEFAULT_BIN_DAYS,
) -> DataFrame:
    """Exposure rows with their visit's concurrent count, without patient attributes."""
    return _with_count(_exposure_rows(encs, meds, classes, bin_days)).select(
        "patient_id", "encounter_id", "encounterclass", "encounter_start", "medication_code",
        "medication_description", "concurrent_medication_count",
    )

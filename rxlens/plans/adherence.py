"""Medication adherence: treatment gaps between refills of oral tablets.

A refill series is one patient's fills of one drug code in start order (ties broken by the
surrogate id). Each fill after the first is compared with the fill just before it: the gap is
the calendar days from that fill's stop to this fill's start. The previous fill's stop is used
even when an earlier fill lasts longer, and a gap may be negative. A fill following an
open-ended fill has no gap, and neither does the first fill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.operators.intervals import previous_in_order

ORAL_TABLET = "%oral tablet%"
GAP_DAYS = 30
MIN_FILLS = 5


def matching_fills(meds: DataFrame, form: str = ORAL_TABLET) -> DataFrame:
    """Fills whose description matches ``form``, a LIKE pattern that ignores letter case."""
    return meds.where(F.col("description").ilike(form)).select(
        F.col("id").alias("medication_id"), "patient_id", "code", "description", "start", "stop"
    )


def ordered_fills(meds: DataFrame, form: str = ORAL_TABLET, bin_days: int = 1) -> DataFrame:
    """Matching fills with the stop of the previous one (same patient and code) and the gap in days."""
    ordered = previous_in_order(
        matching_fills(meds, form), ["patient_id", "code"], "start", "medication_id", "stop", "previous_stop", bin_days
    )
    return ordered.withColumn("gap_days", F.datediff(F.to_date("start"), F.to_date("previous_stop")))


def fill_gaps(meds: DataFrame, form: str = ORAL_TABLET, bin_days: int = 1) -> DataFrame:
    """Per matching fill: the previous fill's stop (same patient and code) and the gap in days."""
    return ordered_fills(meds, form, bin_days).select(
        "medication_id", "patient_id", "code", "description", "start", "previous_stop", "gap_days"
    )


def gap_summary(gaps: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Per patient, code and description: fills (gapped rows + 1), largest gap, any gap > ``gap_days``.

    The +1 counts the series' first fill; it is added per description, as the grouping is.
    """
    return (
        gaps.where(F.col("previous_stop").isNotNull())
        .groupBy("patient_id", "code", "description")
        .agg(
            (F.count(F.lit(1)) + 1).alias("total_fills"),
            F.max("gap_days").alias("max_gap_days"),
            F.bool_or(F.col("gap_days") > gap_days).alias("has_treatment_gap"),
        )
    )


def adherence(
    meds: DataFrame,
    patients: DataFrame,
    min_fills: int = MIN_FILLS,
    gap_days: int = GAP_DAYS,
    form: str = ORAL_TABLET,
    sort: bool = True,
) -> DataFrame:
    """Patient-drug series with at least ``min_fills`` fills, labelled adherent or non-adherent.

    A series is non-adherent when any gap exceeds ``gap_days`` (a gap of exactly ``gap_days``
    is adherent). Sorted by the largest gap, descending, then patient and drug when
    ``sort`` is set, so that rows with one gap spread over the sort's partitions.
    """
    series = labelled_series(meds, min_fills, gap_days, form)
    result = series.join(patients.select(F.col("id").alias("patient_id"), "gender"), "patient_id").select(
        "patient_id", "gender", "medication", "total_fills", "max_gap_days", "adherence_status"
    )
    return result.orderBy(F.col("max_gap_days").desc(), "patient_id", "medication") if sort else result


def labelled_series(
    meds: DataFrame, min_fills: int = MIN_FILLS, gap_days: int = GAP_DAYS, form: str = ORAL_TABLET
) -> DataFrame:
    """The adherence rows without patient attributes (patient_id, medication, fills, gap, label)."""
    summary = gap_summary(fill_gaps(meds, form), gap_days).where(F.col("total_fills") >= min_fills)
    return summary.select(
        "patient_id",
        F.col("description").alias("medication"),
        "total_fills",
        "max_gap_days",
        F.when(F.col("has_treatment_gap"), F.lit("non-adherent"))
        .otherwise(F.lit("adherent"))
        .alias("adherence_status"),
    )


def gap_episodes(
    meds: DataFrame, min_fills: int = MIN_FILLS, gap_days: int = GAP_DAYS, form: str = ORAL_TABLET
) -> DataFrame:
    """Every lapse longer than ``gap_days`` in the series the adherence analysis evaluates.

    One row per fill whose gap since the previous fill's stop exceeds ``gap_days``, kept only
    for series (patient, code, description) with at least ``min_fills`` fills, so each
    non-adherent label can be traced to its lapses. The series filter is a semi join against
    one row per series.
    """
    gaps = fill_gaps(meds, form)
    series = gap_summary(gaps, gap_days).where(F.col("total_fills") >= min_fills).select(
        "patient_id", "code", "description"
    )
    lapses = gaps.where(F.col("gap_days") > gap_days)
    return lapses.join(series, ["patient_id", "code", "description"], "left_semi").select(
        "patient_id", "code", "description", "medication_id", "previous_stop", "start", "gap_days"
    )

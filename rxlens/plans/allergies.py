"""Prescriptions of drugs to which the patient has a recorded allergy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reaction severities, worst first.
SEVERITIES = ("SEVERE", "MODERATE", "MILD")


def allergy_conflicts(allergies: DataFrame, meds: DataFrame) -> DataFrame:
    """One row per medication allergy and fill of that drug while the allergy was on record.

    The allergen is the first word of the allergy's description and is looked for in the fill's
    description, ignoring letter case. An allergy without a stop stays on record. A patient has few
    allergies, so the join on the patient grows with the fills alone.
    """
    worst = F.coalesce(*[F.when(F.col("severity1").eqNullSafe(s) | F.col("severity2").eqNullSafe(s), F.lit(s)) for s in SEVERITIES])
    recorded = allergies.where(F.col("category") == "medication").select(
        F.col("id").alias("allergy_id"),
        "patient_id",
        F.col("description").alias("allergy"),
        F.lower(F.regexp_extract("description", "^ *([^ ]+)", 1)).alias("allergen"),
        F.col("start").alias("since"),
        F.col("stop").alias("until"),
        worst.alias("severity"),
    ).where(F.col("allergen") != "")
    fills = meds.select(
        F.col("id").alias("medication_id"),
        "patient_id",
        F.col("description").alias("medication"),
        F.col("start").alias("medication_start"),
    )
    day = F.to_date("medication_start")
    return (
        fills.join(recorded, "patient_id")
        .where(F.contains(F.lower("medication"), F.col("allergen")))
        .where((day >= F.col("since")) & (F.col("until").isNull() | (day <= F.col("until"))))
        .select("allergy_id", "medication_id", "patient_id", "allergy", "medication", "medication_start", "severity")
    )

"""Cohort tables on users of a drug class: their baseline at first use, and hospital visits on and off it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlens.plans.exposure import HOSPITAL_CLASSES
from rxlens.plans.interactions import CLASS_RULES, classified_only, classify

SYSTOLIC_PRESSURE = "8480-6"
LOOK_BACK_DAYS = 365


def first_use_baseline(
    patients: DataFrame,
    visits: DataFrame,
    meds: DataFrame,
    conditions: DataFrame,
    pressures: DataFrame,
    class_rules=CLASS_RULES,
    look_back_days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Each patient's state when first given each drug class.

    ``visits`` are the hospital visits and ``pressures`` the blood-pressure observations. Only earlier
    days count: visits of the last ``look_back_days``, distinct diagnoses, and the latest reading.
    """
    key = ["patient_id", "drug_class"]
    first = (
        classified_only(classify(meds, class_rules))
        .groupBy(*key).agg(F.to_date(F.min("start")).alias("index_date"))
    )
    days_before = F.datediff("index_date", F.to_date("visit_start"))
    stays = (
        first.join(visits.select("patient_id", F.col("start").alias("visit_start")), "patient_id")
        .where(days_before.between(1, look_back_days))
        .groupBy(*key).agg(F.count(F.lit(1)).alias("prior_hospital_visits"))
    )
    diagnoses = conditions.groupBy("patient_id", "code").agg(F.min("start").alias("diagnosed"))
    known = (
        first.join(diagnoses, "patient_id").where(F.col("diagnosed") < F.col("index_date"))
        .groupBy(*key).agg(F.count(F.lit(1)).alias("prior_conditions"))
    )
    readings = pressures.where(F.col("value_numeric").isNotNull()).select(
        "patient_id", F.struct("date", "id", "value_numeric").alias("reading"))
    latest = (
        first.join(readings, "patient_id").where(F.to_date("reading.date") < F.col("index_date"))
        .groupBy(*key).agg(F.max("reading").getField("value_numeric").alias("last_systolic"))
    )

    def day_of_year(column: str):
        return F.month(column) * 100 + F.dayofmonth(column)

    before_birthday = (day_of_year("index_date") < day_of_year("birthdate")).cast("int")
    people = patients.select(F.col("id").alias("patient_id"), "gender", "birthdate")
    return (
        first.join(people, "patient_id").join(stays, key, "left").join(known, key, "left").join(latest, key, "left")
        .select(
            *key,
            "index_date",
            "gender",
            (F.year("index_date") - F.year("birthdate") - before_birthday).alias("age"),
            F.coalesce("prior_hospital_visits", F.lit(0).cast("bigint")).alias("prior_hospital_visits"),
            F.coalesce("prior_conditions", F.lit(0).cast("bigint")).alias("prior_conditions"),
            "last_systolic",
        )
    )


def hospital_visit_rates(
    encounters: DataFrame, meds: DataFrame, class_rules=CLASS_RULES, classes: tuple[str, ...] = HOSPITAL_CLASSES
) -> DataFrame:
    """Per drug class, its users' hospital visits on days covered by a fill and on their other days.

    Patients are observed from their first to their last encounter. A fill covers the days after its
    start up to its stop. Fills and visits are read in day order per patient and class: a fill adds
    the days that no earlier one covers, and a visit is covered if an earlier fill reaches its day.
    """
    observed = encounters.groupBy("patient_id").agg(
        F.to_date(F.min("start")).alias("first_day"), F.to_date(F.max("start")).alias("last_day"))
    fills = (
        classified_only(classify(meds, class_rules))
        .select("patient_id", "drug_class", F.to_date("start").alias("start"), F.to_date("stop").alias("stop"))
        .distinct()
        .join(observed, "patient_id", "left")
        .select(
            "patient_id",
            "drug_class",
            F.greatest(F.date_add("start", 1), "first_day").alias("day"),
            F.when(F.col("last_day").isNotNull(), F.least("stop", "last_day")).alias("until"),
            (F.datediff("last_day", "first_day") + 1).alias("observed_days"),
            F.lit(0).alias("visits"),
        )
    )
    hospital = encounters.where(F.col("encounterclass").isin(*classes)).groupBy(
        "patient_id", F.to_date("start").alias("day")).agg(F.count(F.lit(1)).cast("int").alias("visits"))
    users = fills.select("patient_id", "drug_class").distinct()
    none = F.lit(None)
    visits = users.join(hospital, "patient_id").select(
        "patient_id", "drug_class", "day", none.cast("date").alias("until"), none.cast("int").alias("observed_days"), "visits")

    earlier = (
        Window.partitionBy("patient_id", "drug_class").orderBy("day", "visits")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ordered = fills.unionByName(visits).withColumn("reached", F.max("until").over(earlier))
    # greatest() passes over nulls: the first fill has nothing before it, a visit adds no days.
    added = F.greatest(F.datediff("until", F.greatest("day", F.date_add("reached", 1))) + 1, F.lit(0))
    covered = F.coalesce(F.col("reached") >= F.col("day"), F.lit(False))
    per_user = ordered.groupBy("patient_id", "drug_class").agg(
        F.coalesce(F.max("observed_days"), F.lit(0)).alias("observed_days"),
        F.sum(added).alias("days_on"),
        F.sum(F.when(covered, F.col("visits")).otherwise(0)).alias("visits_on"),
        F.sum("visits").alias("visits"),
    )
    rates = per_user.groupBy("drug_class").agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum("days_on").alias("days_on"),
        F.sum(F.col("observed_days") - F.col("days_on")).alias("days_off"),
        F.sum("visits_on").alias("visits_on"),
        F.sum(F.col("visits") - F.col("visits_on")).alias("visits_off"),
    )
    on, off = F.col("visits_on") / F.col("days_on"), F.col("visits_off") / F.col("days_off")
    comparable = (F.col("days_on") > 0) & (F.col("days_off") > 0) & (F.col("visits_off") > 0)
    return rates.withColumn("rate_ratio", F.when(comparable, on / off))


def measurement_changes(
    meds: DataFrame, observations: DataFrame, class_rules=CLASS_RULES, days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Per drug class, code and units: patients' last values before first use against the first ones after.

    Values count from the ``days`` before and after the day of first use, not from that day itself; of several
    at one moment, the one with the highest id. Only patients with both are compared. Missing units are one unit.
    """
    key = ["patient_id", "drug_class", "code", "units"]
    first = classified_only(classify(meds, class_rules)).groupBy("patient_id", "drug_class").agg(
        F.to_date(F.min("start")).alias("index_date"))
    values = observations.where(F.col("value_numeric").isNotNull()).select("patient_id", "code", "units", "date", "id", "value_numeric")
    passed = F.datediff(F.to_date("date"), "index_date")
    before = F.when(passed < 0, F.struct("date", "id", "value_numeric"))
    # of values at one moment the highest id counts, so ids fall where moments rise
    after = F.when(passed > 0, F.struct("date", (-F.col("id")).alias("id"), "value_numeric"))
    changes = (
        first.join(values, "patient_id").where(F.abs(passed).between(1, days))
        .groupBy(*key).agg(F.max(before)["value_numeric"].alias("before"), F.min(after)["value_numeric"].alias("after"))
        .where(F.col("before").isNotNull() & F.col("after").isNotNull())
    )
    return changes.groupBy("drug_class", "code", "units").agg(
        F.count(F.lit(1)).alias("patients"), F.avg("before").alias("mean_before"), F.avg("after").alias("mean_after"),
        F.count_if(F.col("after") > F.col("before")).cast("bigint").alias("risen"),
        F.count_if(F.col("after") < F.col("before")).cast("bigint").alias("fallen"))

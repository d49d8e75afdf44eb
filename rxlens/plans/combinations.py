"""Sets of three or more ingredients that many patients take at one time.

What a patient takes together is complete whenever a fill starts, so those moments are looked at and
no others. Sets grow by one ingredient at a time, and only sets that enough patients take grow further.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.functions.ingredients import named_ingredients
from rxlens.operators.intervals import DEFAULT_BIN_DAYS, point_in_interval_join
from rxlens.session import use_checkpoint_root

MIN_SHARE = 0.005
MIN_PATIENTS = 2
SMALLEST_SET = 3


def taken_together(meds: DataFrame, bin_days: int = DEFAULT_BIN_DAYS) -> DataFrame:
    """(patient_id, taken): the distinct sets of ingredients active when a fill of the patient starts."""
    fills = meds.select("patient_id", "start", "stop", F.lower("description").alias("description")).distinct()
    fills = fills.select("patient_id", "start", "stop", named_ingredients("description").alias("ingredients")).where(F.size("ingredients") > 0)
    moments = fills.select("patient_id", F.col("start").alias("moment")).distinct()
    active = point_in_interval_join(moments, fills, "patient_id", "moment", "start", "stop", bin_days)
    return active.select("patient_id", "moment", F.explode("ingredients").alias("ingredient")).groupBy("patient_id", "moment").agg(
        F.array_sort(F.collect_set("ingredient")).alias("taken")).select("patient_id", "taken").distinct()


def drug_combinations(meds: DataFrame, min_share: float = MIN_SHARE, bin_days: int = DEFAULT_BIN_DAYS) -> DataFrame:
    """(ingredients, patients) for every set of three or more ingredients that enough patients take together.

    Enough are MIN_PATIENTS, and ``min_share`` of all patients with a medication row. At one moment
    each ingredient must be named by an active row; a combination product counts for all it names.
    """
    use_checkpoint_root(meds.sparkSession)
    least = max(MIN_PATIENTS, min_share * meds.agg(F.countDistinct("patient_id")).first()[0])
    patients = F.countDistinct("patient_id").alias("patients")

    def frequent(found: DataFrame, column: str) -> DataFrame:
        return found.groupBy(column).agg(patients).where(F.col("patients") >= least).checkpoint()

    sets = taken_together(meds, bin_days).where(F.size("taken") >= SMALLEST_SET).checkpoint()
    single = frequent(sets.select("patient_id", F.explode("taken").alias("ingredient")), "ingredient")
    # ingredients that too few patients take are in no set
    usual = sets.withColumn("set_id", F.monotonically_increasing_id()).select("patient_id", "set_id", F.explode("taken").alias("ingredient"))
    usual = usual.join(single.select("ingredient"), "ingredient").groupBy("patient_id", "set_id").agg(
        F.array_sort(F.collect_list("ingredient")).alias("taken"))
    grown = usual.where(F.size("taken") >= SMALLEST_SET).select("patient_id", "taken").distinct().select(
        "patient_id", "taken", F.array().cast("array<string>").alias("ingredients"))

    results, size = [], 0
    while True:
        size += 1
        last = F.element_at("ingredients", -1)
        following = F.filter("taken", lambda x: x > last) if size > 1 else F.col("taken")
        grown = grown.select("patient_id", "taken", F.explode(F.transform(
            following, lambda x: F.array_append("ingredients", x))).alias("ingredients")).checkpoint()
        found = frequent(grown, "ingredients")
        if found.isEmpty():
            break
        if size >= SMALLEST_SET:
            results.append(found)
        grown = grown.join(found.select("ingredients"), "ingredients")
    none = found.select("ingredients", "patients")  # the last level is empty
    return reduce(DataFrame.unionByName, results, none)

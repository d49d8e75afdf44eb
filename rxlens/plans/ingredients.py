"""Analyses by ingredient instead of by product: rankings, joint use and safety signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxlens.functions.ingredients import named_ingredients
from rxlens.operators.intervals import DEFAULT_BIN_DAYS, overlapping_pairs, point_in_interval_join
from rxlens.plans.interactions import CLASS_RULES, INTERACTION_RULES, drug_class, mirrored_rules


def ingredient_rankings(meds: DataFrame, adherence: DataFrame, events: DataFrame) -> DataFrame:
    """Every ingredient of ``meds``, ranked by patients with a lapse and by exposures at hospital visits.

    ``adherence`` and ``events`` are the results of those analyses. Products are counted before they
    are split into ingredients. The ranks order one row per ingredient, a list as short as a formulary.
    """
    zero = F.lit(0).cast("bigint")
    listed = meds.select("description").distinct().select(F.explode(named_ingredients("description")).alias("ingredient"))
    lapsed = (
        adherence.where(F.col("adherence_status") == "non-adherent")
        .select("patient_id", F.explode(named_ingredients("medication")).alias("ingredient"))
        .groupBy("ingredient").agg(F.countDistinct("patient_id").alias("nonadherent_patients"))
    )
    exposed = (
        events.groupBy("medication_description").agg(F.count(F.lit(1)).alias("n"))
        .select("n", F.explode(named_ingredients("medication_description")).alias("ingredient"))
    )
    stacked = (
        listed.select("ingredient", zero.alias("nonadherent_patients"), zero.alias("exposures"))
        .unionByName(lapsed.select("ingredient", "nonadherent_patients", zero.alias("exposures")))
        .unionByName(exposed.select("ingredient", zero.alias("nonadherent_patients"), F.col("n").alias("exposures")))
    )
    totals = stacked.groupBy("ingredient").agg(
        F.sum("nonadherent_patients").alias("nonadherent_patients"), F.sum("exposures").alias("exposures"))

    def rank(column: str):
        return F.rank().over(Window.orderBy(F.col(column).desc())).cast("bigint")

    return totals.select(
        "ingredient",
        "nonadherent_patients",
        rank("nonadherent_patients").alias("nonadherence_rank"),
        "exposures",
        rank("exposures").alias("exposure_rank"),
    )


def named_fills(meds: DataFrame) -> DataFrame:
    """Fills with their ``ingredients``; rows equal but for id and letter case are one fill."""
    content = [c for c in meds.columns if c not in ("id", "description")]
    return (
        meds.withColumn("description", F.lower("description"))
        .groupBy(*content, "description").agg(F.min("id").alias("id"))
        .select("id", "patient_id", "start", "stop", F.array_sort(named_ingredients("description")).alias("ingredients"))
        .where(F.size("ingredients") > 0)
    )


def treatment_periods(fills: DataFrame) -> DataFrame:
    """Overlapping fills of one patient and one set of ingredients, joined into periods.

    A refill series thus becomes a few rows. ``rows`` counts a period's fills. Fills that stop before
    they start have no days to join and are left out.
    """
    series = Window.partitionBy("patient_id", "ingredients").orderBy("start", "id")
    earlier = series.rowsBetween(Window.unboundedPreceding, -1)
    regular = fills.where(F.col("stop").isNull() | (F.col("start") <= F.col("stop")))
    begins = F.when(F.max(F.col("stop").isNull()).over(earlier), False).otherwise(
        F.coalesce(F.col("start") > F.max("stop").over(earlier), F.lit(True)))
    numbered = regular.withColumn("begins", begins).withColumn("period", F.count_if("begins").over(series))
    return numbered.groupBy("patient_id", "ingredients", "period").agg(
        F.min("id").alias("id"),
        F.min("start").alias("start"),
        F.when(~F.bool_or(F.col("stop").isNull()), F.max("stop")).alias("stop"),
        F.count(F.lit(1)).alias("rows"),
    ).drop("period")


def coprescribed_ingredients(
    spark: SparkSession,
    meds: DataFrame,
    class_rules=CLASS_RULES,
    rules=INTERACTION_RULES,
    bin_days: int = DEFAULT_BIN_DAYS,
) -> DataFrame:
    """Pairs of ingredients taken at the same time, with the patients who did and the rule that covers them.

    Two different fills must overlap, one naming each ingredient: one fill of a combination product
    is no joint use, two overlapping ones are. Periods are compared rather than fills, so the join
    does not grow with the number of refills. Only a fill that stops before it starts is compared with
    single fills: it overlaps one that lasts from its stop to its start.
    """
    fills = named_fills(meds)
    periods = treatment_periods(fills)
    met = overlapping_pairs(periods, periods, ["patient_id"], "id", "start", "stop", bin_days).select(
        "patient_id", "ingredients_a", "ingredients_b")
    inverted = fills.where(F.col("stop") < F.col("start")).select(
        "patient_id", F.col("ingredients").alias("ingredients_a"), F.col("start").alias("later"), F.col("stop").alias("sooner"))
    single = fills.select("patient_id", F.col("ingredients").alias("ingredients_b"), "start", "stop")
    spanned = point_in_interval_join(inverted, single, "patient_id", "later", "start", "stop", bin_days).where(
        F.col("start") <= F.col("sooner")).select("patient_id", "ingredients_a", "ingredients_b")
    within = periods.where((F.col("rows") > 1) & (F.size("ingredients") > 1)).select(
        "patient_id", F.col("ingredients").alias("ingredients_a"), F.col("ingredients").alias("ingredients_b"))
    together = (
        met.unionByName(spanned).unionByName(within).distinct()
        .withColumn("a", F.explode("ingredients_a"))
        .withColumn("b", F.explode("ingredients_b"))
        .where(F.col("a") != F.col("b"))
        .select("patient_id", F.least("a", "b").alias("ingredient_a"), F.greatest("a", "b").alias("ingredient_b"))
        .distinct()
    )
    counts = together.groupBy("ingredient_a", "ingredient_b").agg(F.count(F.lit(1)).alias("patients"))
    classed = counts.withColumn("drug_class", drug_class("ingredient_a", class_rules)).withColumn(
        "partner_class", drug_class("ingredient_b", class_rules))
    return classed.join(F.broadcast(mirrored_rules(spark, rules)), ["drug_class", "partner_class"], "left").select(
        "ingredient_a", "ingredient_b", "patients", "interaction_risk")


def safety_signals(exposures: DataFrame, conditions: DataFrame) -> DataFrame:
    """Diagnoses recorded more often at hospital visits with an ingredient active than at the others.

    ``exposures`` has a row per visit and active medication. One row per ingredient and diagnosis that
    meet at a visit; ``reporting_ratio`` is null if no visit without the ingredient has the diagnosis.
    """
    taken = exposures.select(
        "encounter_id", F.explode_outer(named_ingredients("medication_description")).alias("ingredient")).distinct()
    visits = taken.select("encounter_id").distinct()
    diagnosed = (
        conditions.select("encounter_id", F.col("code").alias("condition_code")).distinct()
        .join(visits, "encounter_id", "left_semi")
    )
    named = taken.where(F.col("ingredient").isNotNull())
    both = named.join(diagnosed, "encounter_id").groupBy("ingredient", "condition_code").agg(
        F.count(F.lit(1)).alias("both_visits"))
    by_ingredient = named.groupBy("ingredient").agg(F.count(F.lit(1)).alias("ingredient_visits"))
    by_condition = diagnosed.groupBy("condition_code").agg(F.count(F.lit(1)).alias("condition_visits"))
    others = F.col("condition_visits") - F.col("both_visits")
    share = F.col("both_visits") / F.col("ingredient_visits")
    share_without = others / (F.col("total_visits") - F.col("ingredient_visits"))
    return (
        both.join(by_ingredient, "ingredient").join(by_condition, "condition_code")
        .withColumn("total_visits", visits.agg(F.count(F.lit(1))).scalar())
        .select(
            "ingredient", "condition_code", "both_visits", "ingredient_visits", "condition_visits", "total_visits",
            F.when(others > 0, share / share_without).alias("reporting_ratio"),
        )
    )

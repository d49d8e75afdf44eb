"""Headline figures of the three analyses, as a report would quote them.

All are aggregates over an analysis result (pass it unsorted: no summary needs its order).
Top-k rankings break ties on their remaining columns in byte order, so they are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.operators.profiling import ranked_top
from rxlens.plans.interactions import INTERACTION_RULES, interaction_rules


def adherence_overview(adh: DataFrame) -> DataFrame:
    """Pairs, patients, adherent and non-adherent pairs, patients with a lapse, largest gap."""
    nonadherent = F.col("adherence_status") == "non-adherent"
    return adh.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.countDistinct("patient_id").alias("patients"),
        F.count_if(F.col("adherence_status") == "adherent").cast("bigint").alias("adherent_pairs"),
        F.count_if(nonadherent).cast("bigint").alias("nonadherent_pairs"),
        F.countDistinct(F.when(nonadherent, F.col("patient_id"))).alias("nonadherent_patients"),
        F.max("max_gap_days").cast("int").alias("max_gap_days"),
    )


def longest_gaps(adh: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` patient-drug pairs with the longest gaps, ranked 1..k."""
    order = [
        F.col("max_gap_days").desc(), F.col("patient_id"), F.col("medication"),
        F.col("total_fills"), F.col("gender"), F.col("adherence_status"),
    ]
    return ranked_top(
        adh.select("patient_id", "gender", "medication", "total_fills", "max_gap_days", "adherence_status"),
        order, k,
    )


def by_ingredient(df: DataFrame, description: str, names: list[str]) -> DataFrame:
    """``df`` with a row for each of ``names`` found in column ``description``, in column ingredient.

    Letter case doesn't matter. A product with two of them has two rows, one with none has no row.
    """
    found = F.filter(F.array(*map(F.lit, names)), lambda n: F.contains(F.lower(description), F.lower(n)))
    return df.withColumn("ingredient", F.explode(found))


def nonadherence_by_drug(adh: DataFrame, k: int = 10, column: str = "medication") -> DataFrame:
    """Drugs ranked by distinct non-adherent patients.

    A drug is an exact description, or a value of ``column``, such as that of :func:`by_ingredient`.
    """
    counts = (
        adh.where(F.col("adherence_status") == "non-adherent")
        .groupBy(column)
        .agg(F.countDistinct("patient_id").alias("patients"))
    )
    return counts.orderBy(F.col("patients").desc(), F.col(column)).limit(k)


def adverse_event_overview(events: DataFrame) -> DataFrame:
    """Flagged visits, exposure rows and the highest concurrent count."""
    return events.agg(
        F.countDistinct("encounter_id").alias("flagged_encounters"),
        F.count(F.lit(1)).alias("exposure_rows"),
        F.max("concurrent_medication_count").cast("bigint").alias("max_concurrent"),
    )


def events_by(events: DataFrame, column: str) -> DataFrame:
    """Distinct flagged visits per value of ``column`` (encounter class or severity tier)."""
    return events.groupBy(column).agg(F.countDistinct("encounter_id").alias("encounters"))


def implicated_drugs(events: DataFrame, k: int = 10, column: str = "medication_description") -> DataFrame:
    """Drugs (exact description, or another ``column``) most often active at flagged visits."""
    counts = events.groupBy(column).agg(F.count(F.lit(1)).alias("exposures"))
    return counts.orderBy(F.col("exposures").desc(), F.col(column)).limit(k)


def interactions_by_risk(pairs: DataFrame) -> DataFrame:
    """Pairs and distinct patients per risk text."""
    return pairs.groupBy("interaction_risk").agg(
        F.count(F.lit(1)).alias("pairs"), F.countDistinct("patient_id").alias("patients")
    )


def interaction_overview(pairs: DataFrame) -> DataFrame:
    """Total interacting pairs and distinct patients."""
    return pairs.agg(F.count(F.lit(1)).alias("pairs"), F.countDistinct("patient_id").alias("patients"))


def interactions_by_rule(spark: SparkSession, pairs: DataFrame, rules=INTERACTION_RULES) -> DataFrame:
    """Pairs and distinct patients per rule (unordered class pair), rules without pairs included.

    Pairs are keyed by their class pair in sorted order, aggregated, then attached to the
    (few) rules, so the rule table is never joined to the pair rows themselves.
    """
    lo = F.least("drug_class_a", "drug_class_b")
    hi = F.greatest("drug_class_a", "drug_class_b")
    stats = pairs.groupBy(lo.alias("_rx_lo"), hi.alias("_rx_hi")).agg(
        F.count(F.lit(1)).alias("pairs"), F.countDistinct("patient_id").alias("patients")
    )
    r = interaction_rules(spark, rules)
    keyed = r.select("*", F.least("class_a", "class_b").alias("_rx_lo"), F.greatest("class_a", "class_b").alias("_rx_hi"))
    return keyed.join(stats, ["_rx_lo", "_rx_hi"], "left").select(
        "class_a",
        "class_b",
        "interaction_risk",
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        F.coalesce("patients", F.lit(0)).cast("bigint").alias("patients"),
    )


def figures(section: str, row: DataFrame, *columns: str) -> DataFrame:
    """The named ``columns`` of a one-row result as rows (section, metric, value)."""
    values = row.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return values.unpivot([], list(columns), "metric", "value").select(F.lit(section).alias("section"), "metric", "value")


def figures_by(section: str, rows: DataFrame, metric: str, value: str) -> DataFrame:
    """A result with a figure per row as rows (section, metric, value), named by column ``metric``."""
    return rows.select(F.lit(section).alias("section"), F.col(metric).alias("metric"), F.col(value).cast("double").alias("value"))


def patient_safety_summary(adh: DataFrame, events: DataFrame, pairs: DataFrame, patients: DataFrame) -> DataFrame:
    """One row per patient appearing in any analysis, combining their figures (zeros kept).

    Each analysis is first reduced to one row per patient; the three reductions are stacked
    and summed per patient in a single aggregation, with no outer join.
    """
    zero = F.lit(0).cast("bigint")
    none = F.lit(None).cast("bigint")
    a = adh.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("adherence_pairs"),
        F.count_if(F.col("adherence_status") == "non-adherent").cast("bigint").alias("nonadherent_pairs"),
    ).select("patient_id", "adherence_pairs", "nonadherent_pairs",
             zero.alias("flagged_encounters"), none.alias("max_concurrent"), zero.alias("interaction_pairs"))
    e = events.groupBy("patient_id").agg(
        F.countDistinct("encounter_id").alias("flagged_encounters"),
        F.max("concurrent_medication_count").cast("bigint").alias("max_concurrent"),
    ).select("patient_id", zero.alias("adherence_pairs"), zero.alias("nonadherent_pairs"),
             "flagged_encounters", "max_concurrent", zero.alias("interaction_pairs"))
    i = pairs.groupBy("patient_id").agg(F.count(F.lit(1)).alias("interaction_pairs")).select(
        "patient_id", zero.alias("adherence_pairs"), zero.alias("nonadherent_pairs"),
        zero.alias("flagged_encounters"), none.alias("max_concurrent"), "interaction_pairs")
    per_patient = a.unionByName(e).unionByName(i).groupBy("patient_id").agg(
        F.sum("adherence_pairs").cast("bigint").alias("adherence_pairs"),
        F.sum("nonadherent_pairs").cast("bigint").alias("nonadherent_pairs"),
        F.sum("flagged_encounters").cast("bigint").alias("flagged_encounters"),
        F.max("max_concurrent").cast("bigint").alias("max_concurrent"),
        F.sum("interaction_pairs").cast("bigint").alias("interaction_pairs"),
    )
    return per_patient.join(patients.select(F.col("id").alias("patient_id"), "gender"), "patient_id").select(
        "patient_id", "gender", "adherence_pairs", "nonadherent_pairs", "flagged_encounters",
        "max_concurrent", "interaction_pairs",
    )

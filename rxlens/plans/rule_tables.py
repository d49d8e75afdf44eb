"""Drug interactions from rule tables of any length.

Class rules name a text and a class; the first rule whose text occurs in a description gives its class.
Trying every rule on every row would multiply both, so rules are found by an index: each rule is listed
under the rarest of the short pieces of its text, and a description meets only the rules listed under its
own pieces. Each distinct description is classified once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlens.operators.intervals import DEFAULT_BIN_DAYS, overlapping_pairs

PIECE = 5


def _pieces(text: Column, length: Column) -> Column:
    """The distinct pieces of ``text`` with ``length`` characters; none if it is shorter."""
    last = F.length(text) - length + 1
    starts = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda k: F.substr(text, k, length)))


def classes_by_rules(descriptions: DataFrame, rules: DataFrame) -> DataFrame:
    """(description, drug_class) for each distinct description that a rule matches.

    ``rules`` has columns position (order of the rules), text and drug_class. Letter case is ignored,
    accents are kept. Rules with an empty text match nothing.
    """
    listed = rules.select("position", F.lower("text").alias("text"), "drug_class").where("text <> ''")
    size = F.least(F.length("text"), F.lit(PIECE))
    pieces = listed.select("*", F.explode(_pieces(F.col("text"), size)).alias("piece"))
    common = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    index = pieces.join(common, "piece").groupBy("position", "text", "drug_class").agg(F.min(F.struct("n", "piece")).alias("rarest"))
    index = index.select("position", "text", "drug_class", F.col("rarest.piece").alias("piece"))

    distinct = descriptions.select("description").where("description is not null").distinct()
    lowered = distinct.withColumn("lowered", F.lower("description"))
    own = F.flatten(F.transform(F.array(*map(F.lit, range(1, PIECE + 1))), lambda n: _pieces(F.col("lowered"), n)))
    met = lowered.select("description", "lowered", F.explode(own).alias("piece")).join(index, "piece")
    return met.where(F.contains("lowered", "text")).groupBy("description").agg(
        F.min(F.struct("position", "drug_class")).getField("drug_class").alias("drug_class"))


def interactions_by_rules(
    meds: DataFrame, class_rules: DataFrame, interacting: DataFrame, bin_days: int = DEFAULT_BIN_DAYS
) -> DataFrame:
    """Every two overlapping rows of one patient whose classes interact, lower id first, with the risk.

    ``interacting`` has columns class_a, class_b and interaction_risk and holds in either order; of
    several risks for two classes, the first in byte order counts. Classes that interact are looked up among
    those that a patient has, so rows don't multiply with the number of rules.
    """
    classed = meds.join(classes_by_rules(meds, class_rules), "description").select(
        "patient_id", F.col("id").alias("medication_id"), "start", "stop", "drug_class")
    low, high = F.least("class_a", "class_b"), F.greatest("class_a", "class_b")
    risks = interacting.groupBy(low.alias("low"), high.alias("high")).agg(F.min("interaction_risk").alias("interaction_risk"))

    taken = classed.select("patient_id", "drug_class").distinct()
    partners = taken.join(taken.withColumnRenamed("drug_class", "partner_class"), "patient_id").select(
        "*", F.least("drug_class", "partner_class").alias("low"), F.greatest("drug_class", "partner_class").alias("high"))
    partners = partners.join(risks, ["low", "high"]).drop("low", "high")
    earlier = classed.join(partners, ["patient_id", "drug_class"])
    later = classed.withColumn("partner_class", F.col("drug_class"))
    pairs = overlapping_pairs(earlier, later, ["patient_id", "partner_class"], "medication_id", "start", "stop", bin_days)
    return pairs.select("patient_id", "medication_id_a", "medication_id_b", "drug_class_a", "drug_class_b", "interaction_risk")

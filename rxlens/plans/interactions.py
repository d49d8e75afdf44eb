"""Drug interactions: overlapping prescriptions of interacting drug classes.

Each medication row gets at most one drug class, from ordered ingredient rules: the first rule
whose ingredient occurs in the description (ignoring letter case, accents kept) wins, so a
combination product gets only its first class. Two rows of one patient interact when their
classes form an interaction rule in either order and their time intervals overlap (closed
intervals, a null stop is open-ended). Side a of a pair is always the row with the lower id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.functions.constants import constant_table, sql_literal
from rxlens.operators.intervals import DEFAULT_BIN_DAYS, overlapping_pairs

# Ingredient rules in priority order: (drug class, ingredient substrings).
CLASS_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("anticoagulant", ("warfarin",)),
    ("antiplatelet", ("clopidogrel",)),
    ("NSAID", ("ibuprofen", "naproxen", "aspirin")),
    ("ACE_inhibitor", ("lisinopril", "enalapril", "ramipril")),
    ("benzodiazepine", ("diazepam", "lorazepam", "clonazepam")),
    ("opioid", ("hydrocodone", "oxycodone", "tramadol")),
    ("calcium_channel_blocker", ("verapamil",)),
    ("statin", ("simvastatin", "atorvastatin")),
)

# Interacting class pairs and their risk, either order.
INTERACTION_RULES: tuple[tuple[str, str, str], ...] = (
    ("anticoagulant", "NSAID", "Increased bleeding risk"),
    ("antiplatelet", "NSAID", "Increased bleeding risk"),
    ("ACE_inhibitor", "NSAID", "Reduced antihypertensive/renal effect"),
    ("benzodiazepine", "opioid", "Increased respiratory depression risk"),
    ("calcium_channel_blocker", "statin", "Increased myopathy/rhabdomyolysis risk"),
)


def ingredients(class_rules=CLASS_RULES) -> list[tuple[str, str]]:
    """(ingredient, class) in rule order."""
    return [(ing, cls) for cls, ings in class_rules for ing in ings]


def drug_class(description: str = "description", class_rules=CLASS_RULES) -> Column:
    """The class of the first rule whose ingredient occurs in column ``description``, else null.

    One searched CASE over the lower-cased text, in rule order (built as a single expression).
    """
    text = f"lower(`{description}`)"
    arms = " ".join(
        f"WHEN contains({text}, {sql_literal(ing.lower())}) THEN {sql_literal(cls)}"
        for ing, cls in ingredients(class_rules)
    )
    return F.expr(f"CASE {arms} END")


def classify(meds: DataFrame, class_rules=CLASS_RULES) -> DataFrame:
    """Every medication row with its drug class (null when no rule matches)."""
    return meds.select(
        F.col("id").alias("medication_id"),
        "patient_id",
        "description",
        "start",
        "stop",
        drug_class("description", class_rules).alias("drug_class"),
    )


def classified_only(classified: DataFrame) -> DataFrame:
    """Rows with a class; unclassified rows never pair, so they leave before any join."""
    return classified.where(F.col("drug_class").isNotNull())


def interaction_rules(spark: SparkSession, rules=INTERACTION_RULES) -> DataFrame:
    """The interaction rules as a small DataFrame (class_a, class_b, interaction_risk)."""
    return constant_table(spark, list(rules), "class_a string, class_b string, interaction_risk string")


def mirrored_rules(spark: SparkSession, rules=INTERACTION_RULES) -> DataFrame:
    """Each rule in both orders, once: (drug_class, partner_class, interaction_risk)."""
    both = {(a, b, r) for a, b, r in rules} | {(b, a, r) for a, b, r in rules}
    return constant_table(spark, sorted(both), "drug_class string, partner_class string, interaction_risk string")


def overlapping_medications(meds: DataFrame, class_rules=CLASS_RULES, bin_days: int = DEFAULT_BIN_DAYS) -> DataFrame:
    """Every pair of one patient's classified rows whose intervals overlap, lower id first."""
    rows = classified_only(classify(meds, class_rules)).select(
        "patient_id", "medication_id", "start", "stop", "drug_class"
    )
    pairs = overlapping_pairs(rows, rows, ["patient_id"], "medication_id", "start", "stop", bin_days)
    return pairs.select(
        "patient_id", "medication_id_a", "medication_id_b", "drug_class_a", "drug_class_b"
    )


def interacting_pairs(
    spark: SparkSession,
    meds: DataFrame,
    class_rules=CLASS_RULES,
    rules=INTERACTION_RULES,
    bin_days: int = DEFAULT_BIN_DAYS,
) -> DataFrame:
    """Overlapping pairs whose classes interact, with the rule's risk.

    The earlier side is joined to the mirrored rules first (a broadcast of at most twice the rule
    count), so the overlap join is keyed by patient, partner class and time bin: only rows of an
    interacting class are ever compared.
    """
    rows = classified_only(classify(meds, class_rules))
    columns = ["medication_id", "description", "start", "stop", "drug_class"]
    earlier = rows.join(F.broadcast(mirrored_rules(spark, rules)), "drug_class").select(
        "patient_id", "partner_class", "interaction_risk", *columns)
    later = rows.select("patient_id", F.col("drug_class").alias("partner_class"), *columns)
    pairs = overlapping_pairs(earlier, later, ["patient_id", "partner_class"], "medication_id", "start", "stop", bin_days)
    return pairs.select(
        "patient_id",
        "medication_id_a",
        "medication_id_b",
        F.col("description_a").alias("medication_a"),
        "drug_class_a",
        F.col("description_b").alias("medication_b"),
        "drug_class_b",
        "interaction_risk",
        "start_a",
        "stop_a",
        "start_b",
        "stop_b",
    )


def interaction_overlaps(
    spark: SparkSession,
    meds: DataFrame,
    class_rules=CLASS_RULES,
    rules=INTERACTION_RULES,
    bin_days: int = DEFAULT_BIN_DAYS,
) -> DataFrame:
    """When each interacting pair's overlap starts and ends, and how many calendar days it spans.

    The overlap starts at the later start and ends at the earlier stop; it is open (null end and
    days) when both prescriptions are open-ended, and when one stops before it starts, which leaves
    no overlap to measure. Days count calendar dates, so a same-day
    overlap is 0.
    """
    pairs = interacting_pairs(spark, meds, class_rules, rules, bin_days)
    first_day = F.greatest("start_a", "start_b")
    last_day = F.least("stop_a", "stop_b")
    last_day = F.when(last_day >= first_day, last_day)
    return pairs.select(
        "patient_id",
        "medication_id_a",
        "medication_id_b",
        "drug_class_a",
        "drug_class_b",
        "interaction_risk",
        first_day.alias("overlap_start"),
        last_day.alias("overlap_end"),
        F.datediff(F.to_date(last_day), F.to_date(first_day)).alias("overlap_days"),
    )


def interactions(
    spark: SparkSession,
    meds: DataFrame,
    patients: DataFrame,
    class_rules=CLASS_RULES,
    rules=INTERACTION_RULES,
    bin_days: int = DEFAULT_BIN_DAYS,
    sort: bool = True,
) -> DataFrame:
    """Interacting pairs with the patient's gender, sorted by risk text, patient and drugs."""
    pairs = interacting_pairs(spark, meds, class_rules, rules, bin_days)
    result = pairs.join(patients.select(F.col("id").alias("patient_id"), "gender"), "patient_id").select(
        "patient_id",
        "gender",
        "medication_a",
        "drug_class_a",
        "medication_b",
        "drug_class_b",
        "interaction_risk",
    )
    return result.orderBy("interaction_risk", "patient_id", "medication_a", "medication_b") if sort else result

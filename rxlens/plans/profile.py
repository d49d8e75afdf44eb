"""Profiles of the seven raw extracts, the first look at a new delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.functions.constants import constant_table
from rxlens.operators import profiling as P
from rxlens.plans.interactions import CLASS_RULES, ingredients
from rxlens.sources import specs

# Categorical columns per extract whose distinct values are worth listing.
VOCABULARY_COLUMNS: dict[str, tuple[str, ...]] = {
    "patient_extract": ("marital", "race", "ethnicity", "gender", "state"),
    "encounter_extract": ("encounterclass",),
    "observation_extract": ("category", "type", "units"),
    "condition_extract": ("system",),
    "allergy_extract": ("system", "type", "category", "severity1", "severity2"),
    "careplan_extract": ("code",),
}

# Natural keys of the event extracts that have no id of their own.
DUPLICATE_KEYS: dict[str, tuple[str, ...]] = {
    "condition_extract": ("patient", "encounter", "code", "start"),
    "medication_extract": ("patient", "encounter", "code", "start"),
    "observation_extract": ("patient", "encounter", "code", "date"),
    "allergy_extract": ("patient", "encounter", "code", "start"),
}

EXTRACTS = tuple(s.extract for s in specs.TABLES)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _tagged(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("table_name"), *df.columns)


def profile_nulls(raw: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, nulls, row_count) for every column of every extract."""
    return _union([_tagged(n, P.missing_profile(raw[n])) for n in EXTRACTS if n in raw])


def profile_lengths(raw: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, max_length) for every column of every extract."""
    return _union([_tagged(n, P.length_profile(raw[n])) for n in EXTRACTS if n in raw])


def profile_duplicate_keys(raw: dict[str, DataFrame], keys=DUPLICATE_KEYS) -> DataFrame:
    """(table_name, duplicate_groups, surplus_rows) on each event extract's natural key."""
    return _union([
        _tagged(n, P.duplicate_keys(raw[n], list(k), nullable=("encounter",))) for n, k in keys.items()
    ])


def profile_vocabulary(raw: dict[str, DataFrame], columns=VOCABULARY_COLUMNS) -> DataFrame:
    """(table_name, column_name, value, n) for the categorical columns."""
    return _union([_tagged(n, P.vocabulary(raw[n], list(c))) for n, c in columns.items()])


def profile_top_values(raw_table: DataFrame, column: str = "description", k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of one column (by default condition descriptions)."""
    return P.top_values(raw_table, column, k)


def ingredient_coverage(meds: DataFrame, class_rules=CLASS_RULES) -> DataFrame:
    """Per rule ingredient, in rule order: matching rows and distinct codes (zeros kept).

    Each row is matched against every ingredient at once and exploded to the ones it names,
    so a combination product counts for all its ingredients. The per-ingredient totals (at
    most one row per ingredient) are then attached to the rule list so that absent
    ingredients show zeros.
    """
    pairs = ingredients(class_rules)
    text = F.lower(F.col("description"))
    matched = F.filter(F.array(*[F.lit(i) for i, _ in pairs]), lambda i: text.contains(i))
    hits = meds.select(F.explode(matched).alias("ingredient"), "code")
    stats = hits.groupBy("ingredient").agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("code").alias("codes")
    )
    spark = meds.sparkSession
    listed = constant_table(
        spark, [(i, c, n) for n, (i, c) in enumerate(pairs)], "ingredient string, drug_class string, _rx_order int"
    )
    return (
        listed.join(stats, "ingredient", "left")
        .select(
            "ingredient",
            "drug_class",
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce("codes", F.lit(0)).cast("bigint").alias("codes"),
            "_rx_order",
        )
        .orderBy("_rx_order")
        .drop("_rx_order")
    )

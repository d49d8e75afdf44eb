"""Hospital visits on a drug class, each with a comparable visit off it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlens.plans.exposure import HOSPITAL_CLASSES, exposures
from rxlens.plans.interactions import CLASS_RULES, drug_class

GROUP_ROWS = 100_000
SHARED = ("encounterclass", "gender", "age_decade")


def full_years(birthdate: Column, day: Column) -> Column:
    """Age in full years on a day."""
    def place(date: Column) -> Column:
        return F.month(date) * 100 + F.dayofmonth(date)

    return F.year(day) - F.year(birthdate) - (place(day) < place(birthdate)).cast("int")


def exposed_visits(encounters: DataFrame, meds: DataFrame, patients: DataFrame, class_rules=CLASS_RULES) -> DataFrame:
    """(drug_class, exposed, encounter_id, encounterclass, gender, age, age_decade) for every hospital visit and class.

    A visit is exposed to a class if a row of that class is active at its start.
    """
    stays = encounters.where(F.col("encounterclass").isin(*HOSPITAL_CLASSES))
    people = patients.select(F.col("id").alias("patient_id"), "gender", "birthdate")
    age = full_years(F.col("birthdate"), F.col("start"))
    visits = stays.join(people, "patient_id", "left").select(
        F.col("id").alias("encounter_id"), "encounterclass", "gender", age.alias("age"), (F.floor(age / 10) * 10).cast("int").alias("age_decade"))
    active = exposures(stays, meds).select("encounter_id", drug_class("medication_description", class_rules).alias("drug_class"))
    active = active.where("drug_class is not null").groupBy("encounter_id").agg(F.collect_set("drug_class").alias("active"))
    names = F.array(*(F.lit(name) for name, _ in class_rules))
    return visits.join(active, "encounter_id", "left").withColumn("drug_class", F.explode(names)).withColumn(
        "exposed", F.coalesce(F.array_contains("active", F.col("drug_class")), F.lit(False))).drop("active")


def numbered(rows: DataFrame, keys: list[str], id_col: str, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``rows`` with column number: 1, 2, ... within equal ``keys``, in no particular order.

    Rows are numbered in groups by a hash of their id and the groups one after the other, so no task
    holds more than about ``group_rows`` of them, however many share their keys.
    """
    groups = F.floor(rows.select(F.count(F.lit(1))).scalar() / group_rows) + 1
    dealt = rows.withColumn("_rx_group", F.pmod(F.xxhash64(id_col), groups))
    sizes = dealt.groupBy(*keys, "_rx_group").agg(F.count(F.lit(1)).alias("_rx_size"))
    before = Window.partitionBy(*keys).orderBy("_rx_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_rx_group", F.coalesce(F.sum("_rx_size").over(before), F.lit(0)).alias("_rx_offset"))
    same = F.lit(True)
    for c in [*keys, "_rx_group"]:
        same &= F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    within = Window.partitionBy(*keys, "_rx_group").orderBy(id_col)
    placed = dealt.withColumn("_rx_place", F.row_number().over(within)).alias("a").join(offsets.alias("b"), same)
    return placed.select("a.*", (F.col("_rx_place") + F.col("_rx_offset")).alias("number")).drop("_rx_group", "_rx_place")


def matched_visits(visits: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Pairs of an exposed and an unexposed visit that agree in class of visit, gender and age decade.

    ``visits`` are those of :func:`exposed_visits`. For each drug class no visit is used twice, and visits are
    paired until one side has no comparable one left. Missing values agree with each other.
    """
    keys = ["drug_class", *SHARED]
    placed = numbered(visits.select(*keys, "exposed", "encounter_id"), [*keys, "exposed"], "encounter_id", group_rows)
    same = F.col("a.number") == F.col("b.number")
    for c in keys:
        same &= F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    return placed.where("exposed").alias("a").join(placed.where("not exposed").alias("b"), same).select(
        "a.drug_class", F.col("a.encounter_id").alias("exposed_encounter_id"), F.col("b.encounter_id").alias("unexposed_encounter_id"),
        *(f"a.{c}" for c in SHARED))


def matching_balance(visits: DataFrame, pairs: DataFrame) -> DataFrame:
    """How comparable both sides are, before and after pairing.

    One row per drug class, stage ('before' or 'after') and side: number of visits, mean age, and the
    shares of women and of inpatient visits.
    """
    chosen = pairs.select("drug_class", F.explode(F.array("exposed_encounter_id", "unexposed_encounter_id")).alias("encounter_id"))
    kept = visits.join(chosen, ["drug_class", "encounter_id"], "left_semi")
    stages = visits.withColumn("stage", F.lit("before")).unionByName(kept.withColumn("stage", F.lit("after")))
    return stages.groupBy("drug_class", "stage", "exposed").agg(
        F.count(F.lit(1)).alias("visits"), F.avg("age").alias("mean_age"),
        F.avg((F.col("gender") == "F").cast("int")).alias("share_women"),
        F.avg((F.col("encounterclass") == "inpatient").cast("int")).alias("share_inpatient"))

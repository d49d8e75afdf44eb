"""Patients registered twice under different ids, found by probabilistic record linkage.

Two registrations are compared when they agree in at least two personal details. Each detail
then speaks for or against one person by how often it agrees within a person and by chance; an
expectation-maximisation over the counts of comparison patterns learns both, without labels.
Close values (a typing error, exchanged names, a date one day off) and missing ones say nothing.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlens.functions.missing import clean_column

DETAILS = ("first", "middle", "last", "birthdate", "ssn", "drivers", "passport", "address", "birthplace", "gender")
# Details that bring two registrations together. First and last names count as one kind, so exchanged names meet.
SEARCHED = ("first", "last", "birthdate", "ssn", "drivers", "passport", "address", "birthplace")
# More registrations than this with the same details must agree in further ones to be compared.
LARGEST_GROUP = 50
STEPS = 200


def _shared_details(people: DataFrame) -> DataFrame:
    """Pairs of registrations (a, b) that agree in two details, or in more where many agree in those."""
    named = [F.concat(F.lit("name:" if c in ("first", "last") else f"{c}:"), F.col(c)) for c in SEARCHED]
    details = people.select("id", F.array_sort(F.array_distinct(F.array_compact(F.array(*named)))).alias("details"))
    rows = details.select("id", "details", F.explode("details").alias("detail")).select("id", "details", F.array("detail").alias("key"))
    found = []
    for size in range(2, len(SEARCHED) + 1):
        # A key grows by later details only, so each set of details comes once.
        later = F.filter("details", lambda d: d > F.element_at("key", -1))
        rows = rows.select("id", "details", "key", F.explode(later).alias("detail")).select(
            "id", "details", F.concat("key", F.array("detail")).alias("key"))
        counts = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        counted = rows.join(counts, "key")
        large = F.col("n") > (LARGEST_GROUP if size < len(SEARCHED) else float("inf"))
        small = counted.where(~large)
        found.append(small.select("key", F.col("id").alias("a")).join(small.select("key", F.col("id").alias("b")), "key")
                     .where("a < b").select("a", "b"))
        if counts.where(large).isEmpty():
            break
        rows = counted.where(large).select("id", "details", "key")
    return reduce(DataFrame.unionByName, found).distinct()


def _close(detail: str) -> Column:
    """Whether two different values may be the same one, mistyped."""
    a, b = F.col(f"a.{detail}"), F.col(f"b.{detail}")
    if detail == "birthdate":
        return F.abs(F.datediff(F.try_to_date(a), F.try_to_date(b))) <= 1
    if detail == "gender":
        return F.lit(False)
    # One change in every four characters, and two at most.
    close = F.levenshtein(a, b) <= F.least(F.lit(2), F.floor(F.least(F.length(a), F.length(b)) / 4))
    if detail in ("first", "last"):
        return close | ((F.col("a.first") == F.col("b.last")) & (F.col("a.last") == F.col("b.first")))
    return close


def _chance_agreements(people: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Per detail, the pairs of all registrations that have it, and those that agree in it."""
    long = people.select(F.inline(F.array(*[F.struct(F.lit(i).alias("detail"), F.col(c).alias("value")) for i, c in enumerate(DETAILS)])))
    counts = long.where("value IS NOT NULL").groupBy("detail", "value").agg(F.count(F.lit(1)).cast("double").alias("n"))
    having, agreeing = np.zeros(len(DETAILS)), np.zeros(len(DETAILS))
    for r in counts.groupBy("detail").agg(F.sum("n").alias("n"), F.sum(F.expr("n * (n - 1) / 2")).alias("same")).collect():
        having[r.detail], agreeing[r.detail] = r.n * (r.n - 1) / 2, r.same
    return having, agreeing


def learn_weights(patterns: np.ndarray, counts: np.ndarray, pairs: float, having: np.ndarray, agreeing: np.ndarray):
    """Log-odds that any pair is one person, and what each detail adds when it agrees or differs.

    ``patterns`` has a row per comparison pattern (1 agrees, -1 differs, 0 says nothing) and
    ``counts`` its pairs. Pairs never compared count as different people, so that chance
    agreement is learned from all ``pairs``.
    """
    same, differ = patterns == 1, patterns == -1
    within = np.full(patterns.shape[1], 0.9)
    share = (same.sum(1) - 2 * differ.sum(1) >= 3).astype(float)  # a first guess
    for _ in range(STEPS):
        persons = counts * share
        total = persons.sum()
        # Nine agreements and one difference are taken as seen before, which steadies small tables.
        within = (persons @ same + 9) / (persons @ (same | differ) + 10)
        chance = (np.maximum(agreeing - persons @ same, 0) + 0.5) / (np.maximum(having - persons @ (same | differ), 0) + 1)
        chance = np.minimum(chance, 0.99)
        prior = np.log((total + 0.5) / (max(pairs - total, 0) + 1))
        agree, against = np.log(within / chance), np.log((1 - within) / (1 - chance))
        new = 1 / (1 + np.exp(-np.clip(prior + same @ agree + differ @ against, -500, 500)))
        if np.abs(new - share).max(initial=0) < 1e-9:
            break
        share = new
    return prior, agree, against


def duplicate_patients(raw_patients: DataFrame) -> DataFrame:
    """(patient_a, patient_b, probability) for every two registrations judged to be one person.

    ``raw_patients`` is the patient extract, names included. Ids only name the rows. Where over
    ``LARGEST_GROUP`` registrations agree in the same details, only those agreeing in a further one are compared.
    """
    people = raw_patients.select(clean_column("id").alias("id"), *[clean_column(c).alias(c) for c in DETAILS]).dropDuplicates(["id"])
    pairs = _shared_details(people)
    compared = pairs.join(people.alias("a"), F.col("a.id") == pairs["a"]).join(people.alias("b"), F.col("b.id") == pairs["b"]).select(
        F.col("a.id").alias("patient_a"), F.col("b.id").alias("patient_b"),
        *[F.when(F.col(f"a.{c}") == F.col(f"b.{c}"), 1).when(F.col(f"a.{c}").isNull() | F.col(f"b.{c}").isNull() | _close(c), 0)
          .otherwise(-1).alias(c) for c in DETAILS])
    seen = compared.groupBy(*DETAILS).count().collect()  # at most 3 patterns to the power of the details
    patterns = np.array([r[:-1] for r in seen], int).reshape(-1, len(DETAILS))
    n = people.count()
    prior, agree, against = learn_weights(patterns, np.array([r[-1] for r in seen], float), n * (n - 1) / 2, *_chance_agreements(people))
    evidence = [F.when(F.col(c) == 1, float(agree[i])).when(F.col(c) == -1, float(against[i])).otherwise(0.0) for i, c in enumerate(DETAILS)]
    odds = reduce(Column.__add__, evidence, F.lit(float(prior)))
    return compared.select("patient_a", "patient_b", (1 / (1 + F.exp(-odds))).alias("probability")).where("probability > 0.5")

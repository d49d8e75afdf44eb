"""Prescription cascades: pairs of ingredients that patients start in one order more often than chance explains.

A drug given against a side effect of another is started after it. How often patients start two drugs in either
order is compared with the order that the drugs' overall use over time would bring about.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.functions.ingredients import named_ingredients

WITHIN_DAYS = 365


def _later(days: np.ndarray, counts: np.ndarray, other_days: np.ndarray, other_counts: np.ndarray, within: int) -> float:
    """Combinations of a start with one of the other drug 1 to ``within`` days later."""
    total = np.r_[0, np.cumsum(other_counts)]
    last, first = (total[np.searchsorted(other_days, days + d, "right")] for d in (within, 0))
    return float((counts.astype(float) * (last - first)).sum())


def prescription_cascades(meds: DataFrame, within: int = WITHIN_DAYS) -> DataFrame:
    """A row for every two ingredients that some patient first took 1 to ``within`` days apart.

    a_first and b_first are the patients who started either one first, and sequence_ratio their ratio.
    expected_ratio combines all patients' starts of both ingredients instead of each patient's own, and
    adjusted_ratio is the quotient. Ratios that can't be formed are null. Only the first start counts.
    """
    named = meds.select("patient_id", F.to_date("start").alias("day"), F.explode(named_ingredients("description")).alias("ingredient"))
    starts = named.groupBy("patient_id", "ingredient").agg(F.unix_date(F.min("day")).alias("day"))
    other = starts.select("patient_id", F.col("ingredient").alias("ingredient_b"), F.col("day").alias("day_b"))
    apart = F.col("day_b") - F.col("day")
    pairs = starts.withColumnRenamed("ingredient", "ingredient_a").join(other, "patient_id").where(
        (F.col("ingredient_a") < F.col("ingredient_b")) & F.abs(apart).between(1, within)).groupBy("ingredient_a", "ingredient_b").agg(
        F.count_if(apart > 0).alias("a_first"), F.count_if(apart < 0).alias("b_first"))

    # a list has no more entries than there are days in the data
    by_day = starts.groupBy("ingredient", "day").agg(F.count(F.lit(1)).alias("n"))
    lists = by_day.groupBy("ingredient").agg(F.sort_array(F.collect_list(F.struct("day", "n"))).alias("starts"))
    joined = pairs.join(lists.select(F.col("ingredient").alias("ingredient_a"), F.col("starts").alias("starts_a")), "ingredient_a").join(
        lists.select(F.col("ingredient").alias("ingredient_b"), F.col("starts").alias("starts_b")), "ingredient_b")

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for k in range(len(batch)):
                a, b = ([batch.column(c)[k].values.field(f).to_numpy() for f in ("day", "n")] for c in (4, 5))
                found.append((_later(*a, *b, within), _later(*b, *a, within)))
            first, second = (pa.array([f[c] for f in found], pa.float64()) for c in range(2))
            yield pa.record_batch([*(batch.column(c) for c in range(4)), first, second], names=["ingredient_a", "ingredient_b", "a_first", "b_first", "a_expected", "b_expected"])

    expected = joined.select("ingredient_a", "ingredient_b", "a_first", "b_first", "starts_a", "starts_b").mapInArrow(
        expect, "ingredient_a string, ingredient_b string, a_first long, b_first long, a_expected double, b_expected double")
    rated = expected.withColumns({"sequence_ratio": F.try_divide("a_first", "b_first"), "expected_ratio": F.try_divide("a_expected", "b_expected")})
    return rated.select("ingredient_a", "ingredient_b", "a_first", "b_first", "sequence_ratio", "expected_ratio",
                        F.try_divide("sequence_ratio", "expected_ratio").alias("adjusted_ratio"))

"""What changed between two deliveries, from stored profiles alone.

A profile counts every value of every column, so it is as small as the vocabulary, and profiles of parts
add up. A new delivery is compared with the stored profile of the previous one, which isn't read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxlens.functions.constants import constant_table
from rxlens.functions.missing import clean_column

# Ids, times and free values have no vocabulary to compare.
NOT_COMPARED = ("id", "patient", "encounter", "organization", "provider", "payer", "start", "stop", "date", "value")
KEY = ["table_name", "column_name", "code"]


def delivery_profile(spark: SparkSession, extracts: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, code, value, number, n): how often each value occurs in raw extracts.

    Missing values have neither value nor number. Extracts with columns value, type and code also give the
    numbers of rows of type 'numeric' by code, under column_name 'value'. Every compared column has a
    row, also in an empty delivery.
    """
    parts, columns = [], []
    for name, raw in extracts.items():
        compared = [c for c in raw.columns if c not in NOT_COMPARED]
        columns += [(name, c) for c in compared]
        texts = raw.select(*(clean_column(c).alias(c) for c in compared)).unpivot([], compared, "column_name", "value")
        parts.append(texts.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), "column_name", F.lit(None).cast("string").alias("code"), "value", F.lit(None).cast("double").alias("number"), "n"))
        if {"value", "type", "code"} <= set(raw.columns):
            number = F.nanvl(clean_column("value").try_cast("double"), F.lit(None).cast("double"))
            numbers = raw.where(F.col("type") == "numeric").groupBy("code", number.alias("number")).agg(F.count(F.lit(1)).alias("n"))
            parts.append(numbers.select(F.lit(name).alias("table_name"), F.lit("value").alias("column_name"), "code", F.lit(None).cast("string").alias("value"), "number", "n"))
    listed = constant_table(spark, columns, "table_name string, column_name string").select(
        "*", *(F.lit(None).cast(t).alias(c) for c, t in (("code", "string"), ("value", "string"), ("number", "double"))), F.lit(0).cast("long").alias("n"))
    return reduce(DataFrame.unionByName, parts, listed)


def delivery_drift(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """Per column, and per code of numbers: shares of missing values and the shift between two profiles.

    The shift runs from 0 (same distribution) to 1. For texts it is half the sum of the differences between the shares
    of every value, for numbers the largest difference between the shares of values up to any number. It is
    null if either delivery has no present value.
    """
    sides = earlier.select("*", F.col("n").alias("n_earlier"), F.lit(0).alias("n_new")).unionByName(
        new.select("*", F.lit(0).alias("n_earlier"), F.col("n").alias("n_new")))
    counts = sides.groupBy(*KEY, "value", "number").agg(F.sum("n_earlier").alias("earlier"), F.sum("n_new").alias("new"))
    present = F.col("value").isNotNull() | F.col("number").isNotNull()
    totals = counts.groupBy(*KEY).agg(*(
        F.sum(F.when(where, F.col(c)).otherwise(0)).alias(f"{c}_{name}") for c in ("earlier", "new") for name, where in (("rows", F.lit(True)), ("present", present))))

    def shares(c: str):
        return F.try_divide(F.col(c), F.col(f"{c}_present"))

    same = reduce(lambda a, b: a & b, (F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in KEY))
    joined = counts.where(present).alias("a").join(totals.alias("b"), same).select("a.*", "earlier_present", "new_present")
    apart = joined.withColumn("apart", shares("earlier") - shares("new"))
    texts = apart.where("value is not null").groupBy(*KEY).agg((F.sum(F.abs("apart")) / 2).alias("shift"))
    up_to = Window.partitionBy(*KEY).orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    summed = joined.where("number is not null").select(*KEY, *(
        F.try_divide(F.sum(c).over(up_to), F.col(f"{c}_present")).alias(c) for c in ("earlier", "new")))
    numbers = summed.groupBy(*KEY).agg(F.max(F.abs(F.col("earlier") - F.col("new"))).alias("shift"))
    return totals.alias("a").join(texts.unionByName(numbers).alias("b"), same, "left").select(
        *(f"a.{k}" for k in KEY),
        *(F.try_divide(F.col(f"{c}_rows") - F.col(f"{c}_present"), F.col(f"{c}_rows")).alias(f"{c}_missing") for c in ("earlier", "new")), "shift")

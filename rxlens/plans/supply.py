"""Days covered by supply: how much of the time patients had tablets left, early refills carried forward.

A fill adds its days of supply to a stock, and each day with stock left uses up one day of it. The days
without stock up to a fill are the largest shortfall so far: days passed minus days supplied
before. Shortfalls of successive blocks of time combine, so a history is read in yearly blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlens.plans.adherence import MIN_FILLS, ORAL_TABLET, matching_fills

ENDLESS_DAYS = 1_000_000_000  # the supply of a fill without a stop


def days_covered(meds: DataFrame, min_fills: int = MIN_FILLS, form: str = ORAL_TABLET) -> DataFrame:
    """Per patient and code with ``min_fills`` or more fills: the share of days with supply left.

    The days run from the first fill's start up to, not including, the last one's. Fills with equal start
    and stop count once; one that stops on the day it starts, or earlier, supplies nothing.
    """
    key = ["patient_id", "code"]
    fills = matching_fills(meds, form).select(*key, "start", "stop").distinct()
    day = F.to_date("start")
    supplied = F.greatest(F.coalesce(F.datediff(F.to_date("stop"), day).cast("long"), F.lit(ENDLESS_DAYS)), F.lit(0))
    days = fills.groupBy(*key, day.alias("day")).agg(F.sum(supplied).alias("supply"), F.count(F.lit(1)).alias("fills"))

    number = F.unix_date("day").cast("long")
    earlier = Window.partitionBy(*key, "year").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    ordered = days.withColumn("year", F.year("day"))
    shortfall = number - F.coalesce(F.sum("supply").over(earlier), F.lit(0))
    years = ordered.withColumn("shortfall", shortfall).groupBy(*key, "year").agg(
        F.sum("supply").alias("supply"), F.max("shortfall").alias("shortfall"),
        F.min(number).alias("first"), F.max(number).alias("last"), F.sum("fills").alias("fills"))

    before = Window.partitionBy(*key).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.col("shortfall") - F.coalesce(F.sum("supply").over(before), F.lit(0))
    totals = years.withColumn("shortfall", carried).groupBy(*key).agg(
        F.sum("fills").alias("fills"), (F.max("last") - F.min("first")).alias("period_days"),
        (F.max("last") - F.max("shortfall")).alias("covered_days"))
    return totals.where((F.col("fills") >= min_fills) & (F.col("period_days") > 0)).select(
        *key, "fills", "period_days", "covered_days", (F.col("covered_days") / F.col("period_days")).alias("coverage"))

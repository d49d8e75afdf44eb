"""Profiles of raw extracts: missing values, lengths, duplicate keys and vocabularies.

Profiles read the extract text as received. A value is missing when it is null, empty or one
of the missing-value tokens. Whole-column profiles are one aggregate per table, unpivoted to
one row per column; grouped profiles pre-aggregate on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlens.functions.missing import clean_column, missing_column


def missing_profile(raw: DataFrame) -> DataFrame:
    """(column_name, nulls, row_count) for every column."""
    cols = raw.columns
    row = raw.agg(
        F.count(F.lit(1)).alias("_rx_rows"),
        *[F.count_if(missing_column(c)).cast("bigint").alias(c) for c in cols],
    )
    return row.unpivot(["_rx_rows"], cols, "column_name", "nulls").select(
        "column_name", "nulls", F.col("_rx_rows").cast("bigint").alias("row_count")
    )


def length_profile(raw: DataFrame) -> DataFrame:
    """(column_name, max_length) in characters over non-missing values; null if all missing."""
    cols = raw.columns
    row = raw.agg(*[F.max(F.length(clean_column(c))).cast("int").alias(c) for c in cols])
    return row.unpivot([], cols, "column_name", "max_length")


def duplicate_keys(raw: DataFrame, key: list[str], nullable: tuple[str, ...] = ()) -> DataFrame:
    """One row: key values held by several rows, and the rows beyond the first in them.

    Key text is compared exactly; in ``nullable`` columns every missing marker is one value.
    """
    cols = [clean_column(c).alias(c) if c in nullable else F.col(c) for c in key]
    counts = raw.select(*cols).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.count_if(F.col("n") > 1).cast("bigint").alias("duplicate_groups"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )


def vocabulary(raw: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, n) per distinct non-missing value, plus a null row for missing ones."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), clean_column(c).alias("value")) for c in columns])
    )
    return (
        raw.select(pairs.alias("_rx_p"))
        .select("_rx_p.column_name", "_rx_p.value")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_values(raw: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-missing values of ``column``, ties by value (byte order)."""
    counts = (
        raw.select(clean_column(column).alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.orderBy(F.col("n").desc(), F.col("value").asc()).limit(k)


def ranked_top(df: DataFrame, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows of ``df`` in ``order`` with their 1-based position.

    The limit runs first (a per-partition top-k merged once), so the ranking window only
    ever sees ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), *df.columns)

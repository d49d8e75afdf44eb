"""Integrity constraints as jobs that return their violations.

Parquet tables enforce neither keys nor NOT NULL, so each constraint is a query whose result
lists what breaks it; an empty result (or all-zero counts) means the table is clean. Every
operator makes one pass over its table: column checks are one aggregate, then unpivoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlens.functions.parse import DECIMAL_NUMBER


def _unpivot_counts(row: DataFrame, names: list[str], value_name: str) -> DataFrame:
    return row.unpivot([], names, "column_name", value_name)


def null_violations(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: (column_name, violations = rows where it is null)."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, violations bigint")
    row = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    return _unpivot_counts(row, columns, "violations")


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, plus one row for null keys: (key, n).

    Grouping pre-aggregates on the map side, so one very frequent value costs no more than
    any other.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.where((F.col("n") > 1) | F.col(key).isNull())


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-null ``fk`` matches no ``pk`` of ``parent`` (a null key passes)."""
    keys = parent.select(F.col(pk).alias("_rx_pk")).where(F.col("_rx_pk").isNotNull())
    return child.where(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("_rx_pk"), "left_anti")


def length_violations(df: DataFrame, bounded: list[tuple[str, int]]) -> DataFrame:
    """One row per bounded text column: values longer than the limit, in characters."""
    if not bounded:
        return df.sparkSession.createDataFrame([], "column_name string, violations bigint")
    row = df.agg(*[F.count_if(F.length(c) > n).cast("bigint").alias(c) for c, n in bounded])
    return _unpivot_counts(row, [c for c, _ in bounded], "violations")


def money_overflow(raw: DataFrame, columns: list[str], digits: int = 10, scale: int = 2) -> DataFrame:
    """Per raw money column: amounts that, rounded to ``scale`` places, exceed ``digits`` digits.

    Amounts are read through a wide decimal, and those too large even for that as doubles.
    """
    limit = F.lit(10 ** (digits - scale)).cast(f"decimal(38,{scale})")

    def overflows(text: Column) -> Column:
        number = F.when(F.trim(text).rlike(DECIMAL_NUMBER), F.trim(text))
        return F.coalesce(F.abs(number.try_cast(f"decimal(38,{scale})")) >= limit, F.abs(number.try_cast("double")) >= float(10 ** (digits - scale)))

    row = raw.agg(
        *[
            F.count_if(overflows(F.col(c))).cast("bigint").alias(c)
            for c in columns
        ]
    )
    return _unpivot_counts(row, columns, "violations")

"""Key and constraint checks over the seven loaded tables.

These are the constraints a relational schema would enforce on insert: required columns,
unique ids, references to existing patients and encounters, and text and money that fit their
declared sizes. Each returns its violations; the refresh job refuses to write when any exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.functions.missing import clean_column
from rxlens.operators import constraints as K
from rxlens.sources import specs


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, violations) for every required column, zeros included."""
    return _union([
        K.null_violations(tables[s.table], s.required).select(
            F.lit(s.table).alias("table_name"), "column_name", "violations"
        )
        for s in specs.TABLES
    ])


def primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, n) for repeated or null ids.

    Tables whose id is the surrogate file position are unique by construction and are not
    re-grouped; only the source ids of patients, encounters and care plans are checked.
    """
    return _union([
        K.key_violations(tables[s.table], "id").select(
            F.lit(s.table).alias("table_name"), F.col("id").cast("string").alias("id"), F.col("n").cast("bigint")
        )
        for s in specs.TABLES
        if not s.surrogate_id
    ])


def foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, record_id, value) for every orphan reference."""
    return _union([
        K.orphans(tables[child], col, tables[parent], "id").select(
            F.lit(child).alias("table_name"),
            F.lit(col).alias("column_name"),
            F.col("id").cast("string").alias("record_id"),
            F.col(col).alias("value"),
        )
        for child, col, parent in specs.FOREIGN_KEYS
    ])


def domains(tables: dict[str, DataFrame], raw_patients: DataFrame) -> DataFrame:
    """(table_name, column_name, violations) for every bounded text column and money column.

    Money is checked on the extract text read through a wide decimal, so an amount too large
    for ``decimal(10,2)`` is counted rather than failing the check itself.
    """
    parts = [
        K.length_violations(tables[s.table], s.bounded).select(
            F.lit(s.table).alias("table_name"), "column_name", "violations"
        )
        for s in specs.TABLES
    ]
    money = [f.source for f in specs.PATIENTS.money]
    cleaned = raw_patients.select(*[clean_column(c).alias(c) for c in money])
    parts.append(K.money_overflow(cleaned, money).select(
        F.lit("patients").alias("table_name"), "column_name", "violations"
    ))
    return _union(parts)

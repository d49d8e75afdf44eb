"""Small constant tables built inside the plan.

Rule tables are a handful of rows known on the driver. Building them as an inline ``VALUES``
relation keeps them a local relation that Catalyst can broadcast or fold, with no Python
worker involved at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_literal(value) -> str:
    """A SQL literal for a string, integer, float, bool or None."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def constant_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A DataFrame of ``rows`` with ``schema`` ("name type, ..."), as an inline VALUES table."""
    fields = [f.strip().split()[0] for f in schema.split(",")]
    types = [f.strip().split(None, 1)[1] for f in schema.split(",")]
    casts = ", ".join(f"CAST(`{n}` AS {t}) AS `{n}`" for n, t in zip(fields, types))
    if not rows:
        return spark.sql(f"SELECT {casts} FROM (SELECT {', '.join('NULL AS `' + n + '`' for n in fields)}) WHERE FALSE")
    values = ", ".join("(" + ", ".join(sql_literal(v) for v in r) + ")" for r in rows)
    cols = ", ".join(f"`{n}`" for n in fields)
    return spark.sql(f"SELECT {casts} FROM VALUES {values} AS t({cols})")

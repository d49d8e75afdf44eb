"""Comparison of results with DuckDB over the same extracts."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

from rxlens.sources import specs

EXTRACTS = [s.extract for s in specs.TABLES]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every extract of ``source_dir`` registered as a view under its name."""
    con = duckdb.connect()
    for name in EXTRACTS:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def normalize(value):
    """A comparable form of one result value from either engine."""
    if value is None:
        return None
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return str(value)
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in records), key=repr)

"""Strict parsing of extract text into typed columns.

A load must fail on a present value that cannot be read as its declared type, whatever the
session's ANSI setting. ``try_cast`` gives null for unreadable input; :func:`parse_or_fail_sql`
turns "present but unreadable" into a task error with the column named, and keeps the whole
expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_or_fail_sql(text_sql: str, type_name: str, label: str) -> str:
    """SQL that casts ``text_sql`` to a type and raises if a non-null value doesn't parse.

    Dates go through a timestamp, since a plain date cast ignores whatever follows the date.
    """
    msg = f"unreadable {type_name} in {label}: ".replace("'", "\\'")
    source = f"try_cast({text_sql} AS timestamp_ntz)" if type_name == "date" else text_sql
    return (
        f"coalesce(try_cast({source} AS {type_name}), "
        f"CASE WHEN ({text_sql}) IS NOT NULL THEN raise_error(concat('{msg}', {text_sql})) END)"
    )


def read_decimal_number(text: Column) -> Column:
    """Read ``text`` as a finite decimal number (double), null when it is not one.

    Surrounding white space is ignored; ``NaN`` and ``Infinity`` are not numbers here.
    """
    trimmed = F.trim(text)
    number = F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)

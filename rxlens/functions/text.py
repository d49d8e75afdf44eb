"""Text renderings of typed values used inside issue messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_text(col: Column) -> Column:
    """A date as ``YYYY-MM-DD``."""
    return F.date_format(col, "yyyy-MM-dd")


def timestamp_text(col: Column) -> Column:
    """A wall-clock timestamp as ``YYYY-MM-DD HH:MM:SS``, whatever the session's time zone."""
    return F.substring(col.cast("string"), 1, 19)


def double_text(col: Column) -> Column:
    """A double as the shortest decimal that reads back to it, never in E notation.

    Spark writes doubles from 1e7 up and below 1e-3 as ``-d.dddE-n``. Their digits are kept and the
    point is moved by the exponent; at least one digit stays on either side of it.
    """
    plain = col.cast("string")
    sign, first, rest, power = (F.regexp_extract(plain, r"^(-?)(\d)\.(\d+)E(-?\d+)$", k) for k in range(1, 5))
    digits = F.concat(first, F.regexp_replace(rest, "0+$", ""))
    shift = power.cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -shift - 1), digits)
    padded = F.rpad(digits, F.greatest(F.length(digits), shift + 2), "0")
    large = F.concat(F.substring(padded, F.lit(1), shift + 1), F.lit("."), F.substring(padded, shift + 2, F.length(padded)))
    return F.when(plain.contains("E"), F.concat(sign, F.when(shift < 0, small).otherwise(large))).otherwise(plain)

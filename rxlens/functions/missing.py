"""Missing values in raw extracts.

Extracts write a missing value as a true null, an empty string, or one of the textual null
tokens that common CSV tooling also reads as missing. Matching is exact: case-sensitive and
untrimmed, so ``" NA"`` or ``"na"`` are values, not missing markers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that counts as a missing value, besides a true null (exact match).
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _quoted(tokens: tuple[str, ...]) -> str:
    return ", ".join("'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in tokens)


def clean_missing_sql(name: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> str:
    """SQL text of :func:`clean_missing` for the column called ``name``."""
    ref = "`" + name.replace("`", "``") + "`"
    return f"CASE WHEN {ref} IN ({_quoted(tokens)}) THEN NULL ELSE {ref} END"


def clean_column(name: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """The column called ``name`` with missing markers nulled, as one expression.

    Built from SQL text so that a wide table costs one call per column to construct, not one
    per token.
    """
    return F.expr(clean_missing_sql(name, tokens))


def missing_column(name: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when the column called ``name`` is null or a missing marker, as one expression."""
    ref = "`" + name.replace("`", "``") + "`"
    return F.expr(f"({ref} IS NULL OR {ref} IN ({_quoted(tokens)}))")

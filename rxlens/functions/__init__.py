"""Column-level helpers shared by the loaders, checks and profiles."""

from rxlens.functions.missing import MISSING_TOKENS, clean_column, missing_column
from rxlens.functions.parse import read_decimal_number
from rxlens.functions.text import date_text, double_text, timestamp_text

__all__ = [
    "MISSING_TOKENS",
    "clean_column",
    "missing_column",
    "read_decimal_number",
    "date_text",
    "double_text",
    "timestamp_text",
]

"""Ingredient names read from drug descriptions such as '24 HR verapamil hydrochloride 120 MG'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading pairs of a number and a word ('24 HR ') never name the drug; the word after them does.
# The pairs are matched possessively, so a part that holds nothing else names no ingredient.
FIRST_NAME = r"^ *(?:[0-9]+(?:\.[0-9]+)? +[^ ]+(?: +|\z))*+([^ ]+)"


def named_ingredients(description: str) -> Column:
    """The distinct ingredients that column ``description`` names, in lower case.

    The parts of a combination product are separated by ' / ' and name one ingredient each. Only
    plain spaces separate words, and accents are kept. A null description gives null.
    """
    parts = F.split(F.lower(F.col(description)), " / ")
    names = F.transform(parts, lambda part: F.regexp_extract(part, FIRST_NAME, 1))
    return F.array_distinct(F.filter(names, lambda name: name != ""))

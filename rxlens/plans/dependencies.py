"""Columns that other columns determine: keys and redundant columns of a table.

A set of columns determines another column if no two rows agree in the whole set and differ in
that column. The search guesses the smallest sets that no pair of rows seen so far speaks
against, at first among some of the rows, and then groups the whole table by each of them. Groups where a column varies rule a
guess out, and the pairs of rows found on the way rule out many more. It ends once every guess
holds on all rows, so the result is exact whichever pairs were seen.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.functions.constants import sql_literal
from rxlens.session import checkpoint_root, remove_own_folder

# The search keeps one flag per set of columns, 2 to the power of this at most.
MOST_COLUMNS = 20
# Sets grouped in one job.
SETS_AT_ONCE = 128
# Groups, counted for every set, that one task keeps at most where rows are spread evenly.
GROUPS_AT_ONCE = 400_000
# Rows among which the first guesses are made. All guesses are then checked on all rows.
ROWS_FOR_GUESSES = 300_000
MOST_SHARE = 0.01

EVENT_TABLES = ("conditions", "medications", "observations", "allergies")


def _hashed(df: DataFrame) -> DataFrame:
    """The rows with every value as a 64-bit hash, named by the column's number."""
    return df.select(*[F.xxhash64(c).alias(f"_rx_{i}") for i, c in enumerate(df.columns)])


def _spread_columns(rows: DataFrame) -> list[int]:
    """The columns in which no value, nor null, has more than one row in ``1 / MOST_SHARE``."""
    values = rows.select(F.posexplode(F.array(*rows.columns)).alias("column", "value"))
    most = values.groupBy("column", "value").count().groupBy("column").agg(F.max("count").alias("most"), F.sum("count").alias("all"))
    return [r["column"] for r in most.where(F.col("most") <= F.col("all") * MOST_SHARE).collect()]


def _by_shared_column(sets: list[int], spread: list[int]) -> list[tuple[int | None, list[int]]]:
    """The sets dealt out by a spread column that they share, as few columns as possible; None for those without."""
    dealt, left = [], list(sets)
    while left:
        column = max(spread, key=lambda i: sum(s >> i & 1 for s in left), default=None)
        own = [s for s in left if column is not None and s >> column & 1]
        if not own:
            return [*dealt, (None, left)]
        dealt.append((column, own))
        left = [s for s in left if s not in own]
    return dealt


def _varying(rows: DataFrame, count: int, sets: list[int], column: int | None) -> list[tuple[int, int, int]]:
    """Groups the rows by each set of columns: (set, columns in which two rows of a group agree, columns that vary).

    Sets of columns are numbers with one bit a column. Each distinct combination comes once. Rows
    are shuffled once by ``column``, which all sets contain, and then grouped by every set where they
    are. Without such a column, groups are few and large, and are summed up before the shuffle.
    """
    seen = range(len(rows.columns))

    def group(chosen: int):
        names = [f"_rx_{i}" for i in seen if chosen >> i & 1]
        place = F.col(f"_rx_{column}") if column is not None else F.xxhash64(F.lit(1), *names)
        return F.struct(F.lit(chosen).alias("set"), F.xxhash64(F.lit(0), *names).alias("group"), place.alias("place"))

    place = "place"
    if column is not None:
        place = f"_rx_{column}"
        rows = rows.repartition(max(1, -(-count * len(sets) // GROUPS_AT_ONCE)), place)
    each = rows.select("*", F.explode(F.array(*map(group, sets))).alias("of"))
    each = each.select(*rows.columns, "of.set", "of.group", *(["of.place"] if column is None else []))
    # All firsts of a group come from one row, and so do all lasts.
    ends = [f(f"_rx_{i}").alias(f"{name}{i}") for i in seen
            for name, f in (("first", F.first), ("last", F.last), ("low", F.min), ("high", F.max))]
    groups = each.groupBy(place, "set", "group").agg(*ends)

    def bits(left: str, right: str, equal: bool):
        return sum((((F.col(f"{left}{i}") == F.col(f"{right}{i}")) == F.lit(equal)).cast("bigint") * (1 << i) for i in seen), F.lit(0))

    found = groups.select("set", bits("first", "last", True).alias("agree"), bits("low", "high", False).alias("vary"))
    return [tuple(r) for r in found.groupBy("set", "agree").agg(F.bit_or("vary").alias("vary")).collect()]


def _smallest_sets(width: int, dependent: int, ruled_out: np.ndarray) -> list[int]:
    """The smallest sets without ``dependent`` that lie in none of the sets that are ``ruled_out``."""
    fails = np.zeros(1 << width, bool)
    fails[ruled_out] = True
    sets = np.arange(1 << width)
    for i in range(width):  # what a set doesn't determine, its parts don't determine either
        without = sets[sets >> i & 1 == 0]
        fails[without] |= fails[without | 1 << i]
    smallest = ~fails & (sets >> dependent & 1 == 0)
    for i in range(width):
        has = sets[sets >> i & 1 == 1]
        smallest[has] &= fails[has ^ 1 << i]
    return np.flatnonzero(smallest).tolist()


def determinants(df: DataFrame) -> list[tuple[list[str], str]]:
    """Every smallest set of columns that determines another column, with that column.

    Null equals null and differs from every value; repeated rows change nothing. A column with
    one value throughout is determined by the empty set alone, and so is each column of an empty
    table. At most ``MOST_COLUMNS`` columns. Values are compared by 64-bit hashes. The table is read
    several times, so pass a stored one.
    """
    columns = df.columns
    width = len(columns)
    if width > MOST_COLUMNS:
        raise ValueError(f"{width} columns; the search handles {MOST_COLUMNS}")
    ruled_out: list[set[int]] = [set() for _ in columns]
    smallest: list[list[int]] = []

    def search(rows: DataFrame, count: int, sets: list[int]) -> list[int]:
        """Checks the sets, and those guessed next, until all guesses hold on these rows."""
        tried: set[int] = set()
        while sets:
            for column, own in _by_shared_column(sets, spread):
                for k in range(0, len(own), SETS_AT_ONCE):
                    for chosen, agree, vary in _varying(rows, count, own[k:k + SETS_AT_ONCE], column):
                        for i in range(width):
                            if not agree >> i & 1:
                                ruled_out[i].add(agree)
                            if vary >> i & 1:
                                ruled_out[i].add(chosen)
            tried.update(sets)
            smallest[:] = [_smallest_sets(width, i, np.array(sorted(ruled_out[i]), int)) for i in range(width)]
            sets = sorted({s for found in smallest for s in found} - tried)
        return sorted({s for found in smallest for s in found})

    count, hashed = df.count(), _hashed(df)
    share = -(-count // ROWS_FOR_GUESSES)
    part = hashed.where(F.pmod(F.xxhash64(*hashed.columns), F.lit(share)) == 0) if share > 1 else hashed
    part = part.persist()
    try:
        spread = _spread_columns(part)
        guesses = search(part, min(count, ROWS_FOR_GUESSES), [0] + [1 << i for i in range(width)])
    finally:
        part.unpersist()
    if share > 1:
        search(hashed, count, guesses)
    return [(sorted(c for j, c in enumerate(columns) if s >> j & 1), columns[i]) for i, found in enumerate(smallest) for s in found]


def column_dependencies(spark: SparkSession, tables, names: tuple[str, ...] = EVENT_TABLES) -> DataFrame:
    """(table_name, determinant, dependent) for the named tables without their surrogate ids."""
    folder = f"{checkpoint_root(spark)}/rxlens-dependencies-{uuid.uuid4().hex}"
    rows = []
    try:
        for name in names:
            tables[name].drop("id").write.parquet(f"{folder}/{name}")
            rows += [(name, *found) for found in determinants(spark.read.parquet(f"{folder}/{name}"))]
    finally:
        remove_own_folder(spark, folder)
    return _listed(spark, rows)


def _listed(spark: SparkSession, rows: list[tuple[str, list[str], str]]) -> DataFrame:
    columns = "table_name string, determinant array<string>, dependent string"
    if not rows:
        return spark.createDataFrame([], columns)
    values = ", ".join(
        f"({sql_literal(table)}, CAST(array({', '.join(map(sql_literal, names))}) AS array<string>), {sql_literal(dependent)})"
        for table, names, dependent in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t(table_name, determinant, dependent)")

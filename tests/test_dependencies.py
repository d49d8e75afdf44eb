"""Column dependencies against a comparison of all pairs of rows."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from rxlens.plans import dependencies
from rxlens.plans.dependencies import determinants


def by_all_pairs(rows, columns):
    found = []
    for a in range(len(columns)):
        smallest = []
        for size in range(len(columns)):
            for s in combinations([i for i in range(len(columns)) if i != a], size):
                if any(set(t) <= set(s) for t in smallest):
                    continue
                if all(r[a] == q[a] or any(r[i] != q[i] for i in s) for r, q in combinations(rows, 2)):
                    smallest.append(s)
        found += [(sorted(columns[i] for i in s), columns[a]) for s in smallest]
    return sorted(found)


@pytest.mark.parametrize("seed", range(4))
def test_equals_all_pairs(spark, seed):
    rng = random.Random(seed)
    columns = ["f", "b", "a", "c", "e", "d"]
    rows = [(rng.choice("xyz"), rng.choice(["u", None, ""]), x := rng.randrange(12), x % 4 if seed else None, "k", rng.choice([1.5, 2.5, None]))
            for _ in range(5 + 10 * seed)]
    df = spark.createDataFrame(rows + rows[:3], "f string, b string, a int, c int, e string, d double")
    assert sorted(determinants(df)) == by_all_pairs(rows, columns)


def test_an_empty_table_and_one_exception(spark):
    assert determinants(spark.createDataFrame([], "a int, b string")) == [([], "a"), ([], "b")]
    rows = [(i, i // 2) for i in range(1000)]
    assert determinants(spark.createDataFrame(rows, "a int, b int")) == [(["a"], "b")]
    assert determinants(spark.createDataFrame(rows + [(7, None)], "a int, b int")) == []


def test_guesses_from_some_rows_are_checked_on_all(spark, monkeypatch):
    """One exception among 3,000 rows, and rows are shuffled once for all sets that share a column."""
    monkeypatch.setattr(dependencies, "ROWS_FOR_GUESSES", 100)
    rows = [(i, i // 2, i % 5, str(i % 5)) for i in range(3000)]
    columns = "a int, b int, c int, d string"
    expected = [(["a"], "b"), (["a"], "c"), (["a"], "d"), (["b", "c"], "a"), (["b", "d"], "a"), (["c"], "d"), (["d"], "c")]
    assert sorted(determinants(spark.createDataFrame(rows, columns))) == sorted(expected)
    assert (["c"], "d") not in determinants(spark.createDataFrame(rows + [(3000, 1500, 0, "4")], columns))
    assert dependencies._by_shared_column([0b011, 0b101, 0b010, 0b1000], [0, 1]) == [(0, [0b011, 0b101]), (1, [0b010]), (None, [0b1000])]

"""Repeated passages against a plain search for every window, and what landmarks promise."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from rxlens.llm.recompression import landmarks
from rxlens.llm.repeated_passages import without_repeated_passages


def expected(rows, width=50):
    """(doc_id, n_words, n_removed, text) of every row, by a table of all windows."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    origin = {}
    for i, words in split:
        for k in range(len(words) - width + 1 if i is not None else 0):
            window = tuple(words[k : k + width])
            origin[window] = min(i, origin.get(window, i))
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - width + 1 if i is not None else 0):
            if origin[tuple(words[k : k + width])] < i:
                gone |= set(range(k, k + width))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return Counter(out)


def test_equal_windows_have_equal_landmarks():
    """A passage between other words, also one full of runs and repeats."""
    numbers = np.random.default_rng(5)
    for passage in (numbers.integers(0, 1000, 120), numbers.integers(0, 3, 120), np.repeat(numbers.integers(0, 4, 30), 4), np.zeros(120, int)):
        found = []
        for _ in range(20):
            before, after = (numbers.integers(0, 4, numbers.integers(0, 40)) for _ in range(2))
            words = np.r_[before, passage, after].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            _, first, last, key = landmarks(words, np.array([0, len(words)]), 50)
            each = np.repeat(key, last - first + 1)
            assert len(each) == len(words) - 49
            found.append(each[len(before) : len(before) + 71])
        assert all((x == found[0]).all() for x in found)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_equals_a_table_of_all_windows(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    want = expected([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    assert sum(row[2] for row in want) > 1000
    assert Counter(map(tuple, without_repeated_passages(docs).collect())) == want


def test_odd_rows(documents):
    passage = " ".join(f"w{k % 70}" for k in range(200))
    rows = [(3, f"Intro\t{passage}\n\n end é"), (5, passage), (5, passage), (7, f"{passage.upper()} tail"), (None, passage), (None, None), (1, None), (2, ""),
            (4, " \n "), (6, " ".join(passage.split()[20:69])), (8, " ".join(passage.split()[20:70])), (9, "same " * 100_000), (10, "same " * 60), (11, f"x {passage[4:]} y")]
    got = Counter(map(tuple, without_repeated_passages(documents(rows)).collect()))
    assert got == expected(rows)
    assert without_repeated_passages(documents([])).count() == 0

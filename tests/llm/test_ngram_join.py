"""The n-gram join against all pairs compared one by one."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rxlens.llm.components import connected_components
from rxlens.llm.ngram_join import similar_documents


def brute(rows, width, percent):
    sets = {}
    for i, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = lowered.replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        grams = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}
        sets[i] = grams or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    return sorted((i, len(sets[i]), root[i]) for i in sets)


def edited_rows(seed):
    """Made-up texts: copies with random edits, shared passages, short, blank and missing texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(300)]
    shared = rng.choices(vocabulary, k=12)
    texts = [None, "", " \n\t", "one", "ONE", "one two", "two one", "one two three four"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([5, 20, 60, 200])) + shared
        for _ in range(rng.randint(1, 9)):
            words = list(base)
            for _ in range(rng.randint(0, 5)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n"]).join(words))
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


@pytest.mark.parametrize("seed, width, percent, block", [(1, 4, 85, None), (2, 5, 80, 300), (3, 2, 60, 100)])
def test_same_groups_as_all_pairs(spark, documents, monkeypatch, seed, width, percent, block):
    if block:
        monkeypatch.setattr("rxlens.llm.ngram_join.BLOCK_SHINGLES", block)
    rows = edited_rows(seed)
    got = similar_documents(documents(rows), width, percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect())) == brute(rows, width, percent)


def test_no_rows(documents):
    assert similar_documents(documents([])).count() == 0


def test_components_of_a_long_chain(spark):
    order = np.random.default_rng(5).permutation(60).tolist()
    edges = [(order[k], order[k + 1]) for k in range(39)] + [(order[k], order[k + 1]) for k in range(40, 59)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {n: min(order[:40]) if n in order[:40] else min(order[40:]) for n in order}


def test_rows_without_an_id_stay(spark):
    rows = [(None, "one two three four five six"), (3, "one two three four five six"), (None, "seven eight"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, 2, 3), (3, 2, 3), (None, 1, None), (None, 0, None)], key=str)

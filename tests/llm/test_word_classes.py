"""The class-based model: exact counts, held-out gain, and the exchange of classes."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from rxlens.llm import word_classes
from rxlens.llm.word_classes import exchange, learn_classes, log_probabilities


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [None]


def test_word_counts_are_exact_and_classes_help(spark, data_root, monkeypatch):
    monkeypatch.setattr(word_classes, "KNOWN_WORDS", 3000)
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    texts = dict(map(tuple, docs.collect()))
    train, rest = docs.where("doc_id % 4 > 0"), docs.where("doc_id % 4 = 0")
    counts = Counter(t for i, text in texts.items() if i % 4 for t in tokens(text))
    total = sum(counts.values())
    base = math.log10(total + 0.5 * (len(counts) + 1))
    got = log_probabilities(rest, learn_classes(train)).collect()
    assert len(got) == rest.count()
    for row in got:
        own = tokens(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert row.base_score == pytest.approx(sum(math.log10(counts[t] + 0.5) - base for t in own))
    assert sum(r.score for r in got) > 0.97 * sum(r.base_score for r in got)


def test_probabilities_sum_to_one(documents):
    """After any word, over the vocabulary and one unseen word in each class."""
    model = learn_classes(documents([(1, "a b a c"), (2, "b a d"), (3, None), (4, "d d e")]))
    for before in range(word_classes.CLASSES):
        steps = 10 ** model.steps[before]
        seen = (steps[model.classes] * (model.counts + 0.5)).sum()
        assert seen + 0.5 * steps.sum() == pytest.approx(1)


def test_scores_follow_the_classes_of_all_words(documents, monkeypatch):
    """Also of words that are too rare to be at hand, and of words that no training text has."""
    monkeypatch.setattr(word_classes, "KNOWN_WORDS", 4)
    texts = {k: " ".join(f"{'ab'[j % 2]}{(j * k) % 7}" for j in range(12)) for k in range(1, 20)} | {20: "new a1 words b2", 21: ""}
    model = learn_classes(documents([(k, t) for k, t in texts.items() if k < 15]))
    known = {r["word"]: (r["class"], r["n"]) for r in model.vocabulary.collect()}
    assert len(known) == model.distinct > 10
    for row in log_probabilities(documents(list(texts.items())), model).collect():
        data = np.frombuffer(texts[row.doc_id].encode(), np.uint8)
        hashes, groups, _ = word_classes._tokens(data, np.array([0, len(data)]))
        before, total = 0, 0.0
        for word, group in zip(hashes.view(np.int64).tolist(), groups):
            own, n = known.get(word, (model.endings[group], 0))
            total += model.steps[before, own] + math.log10(n + 0.5)
            before = own
        assert row.score == pytest.approx(total)


def test_units_in_the_same_places_share_a_class():
    pairs = np.zeros((9, 9), int)
    for a in range(4):
        for b in range(4, 8):
            pairs[a, b] = pairs[b, a] = 50 + a + b
    pairs[8, :4] = pairs[4:8, 8] = 3
    own = exchange(pairs, classes=3)
    assert own[8] == 0 and len(set(own[:4])) == 1 and len(set(own[4:8])) == 1 and own[0] != own[4]


def test_odd_texts(documents):
    odd = [(1, None), (1, None), (2, ""), (3, "x"), (4, "word " * 300_000)]
    nothing = log_probabilities(documents(odd), learn_classes(documents([]))).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known) for r in nothing) == [(1, 1, 0), (1, 1, 0), (2, 1, 0), (3, 2, 0), (4, 300_001, 0)]
    assert log_probabilities(documents([]), learn_classes(documents(odd))).count() == 0

"""Quality counts against a plain count per text, and the cascade's verdicts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from rxlens.llm.quality_cascade import cascade_order, default_rules, judged

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
            n < 10 or 100 * len(repeated) > 20 * n)


def texts():
    """Made-up texts with repeats, symbols and odd spaces."""
    rng = random.Random(4)
    plain = " ".join(rng.choices(["river", "stone", "walks", "über", "été", "and", "the"], k=80))
    made = [None, "", " \n\t ", "a", "a b c d e", "x y z w v " * 2, "\x0b a\x0c\nb ", "Zwölf Boxkämpfer " * 9, plain, plain.upper(),
            plain.replace(" ", "%%% "), "\n".join(["same line here", " ", ""] * 9), "   "]
    for _ in range(40):
        made.append("".join(rng.choices(["a", "b", "ab", " ", "  ", "\n", "\t", "#", "|", "é"], k=rng.randint(1, 300))))
    return made


def test_counts_and_verdicts(documents):
    rows = list(enumerate(texts()))
    got = judged(documents(rows)).orderBy("doc_id").collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert [tuple(r[n] for n in names) for r in got] == [counted(t) for _, t in rows]
    assert not any(r.kept and r.base_failed for r in got)
    assert [r.kept for r in got[8:12]] == [True, False, False, False]


def test_rejecting_and_cheap_rules_come_first(documents):
    docs = documents([(k, " ".join(f"word{j}" for j in range(2500))) for k in range(60)])  # texts that pass the base counts
    slow = F.length(F.regexp_replace("text", "(w|o)+r?d", "x")) < 0
    assert cascade_order(docs, {"slow": slow, "all": F.col("n_words") > 5}) == ["all", "slow"]
    assert cascade_order(documents([]), default_rules()) == list(default_rules())
    assert judged(documents([])).count() == 0


def test_rules_see_no_rejected_documents(documents):
    """Two rules share a quotient that fails for documents without words; other columns are kept."""
    words = F.lit(100) / F.col("n_words")
    docs = documents([(1, None), (2, " "), (3, "one two three four five six seven eight nine ten"), (4, "a b c d e f g h i j k l m n")]).withColumn("counts", F.lit("own"))
    got = judged(docs, {"few": words > 9, "many": words < 1})
    assert {r.doc_id: (r.kept, r.counts) for r in got.collect()} == {1: (False, "own"), 2: (False, "own"), 3: (False, "own"), 4: (True, "own")}

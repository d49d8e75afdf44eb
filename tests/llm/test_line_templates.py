"""Recurring lines: templates with varying fields, copies, and odd texts."""

from __future__ import annotations

import random

import pytest

from rxlens.llm.line_templates import without_recurring_lines


def test_recurring_templates_go_and_all_else_stays(documents):
    """Made-up notices among sentences that no other document has."""
    rng = random.Random(3)

    def own(n=20):
        return " ".join(f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}{rng.choice('xyz') * rng.randint(1, 9)}" for _ in range(n))

    long_notice = "this page was last changed by {} and all of its text may be used under the terms of the licence named below"
    rows, expected = [], {}
    for k in range(12):
        texts = [own(), own(), "", own()]
        notices = [f"Posted on {k} May 20{k:02d} at {k}:30", "All rights reserved.", long_notice.format(rng.choice(["anna", "ben", "carl"]))]
        rows.append((k, "\n".join([notices[0], texts[0], notices[1], texts[1], texts[2], notices[2], texts[3], notices[1]])))
        expected[k] = ("\n".join(texts), 4)
    copy = "\n".join([own(), own(), own()])
    odd = [copy] * 8 + [None, "", "\n\n", "All rights reserved.", own(5), "x " * 200_000]
    for k, text in enumerate(odd, 100):
        rows.append((k, text))
        expected[k] = (text, 0)
    rows.append(rows[0])
    got = without_recurring_lines(documents(rows))
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "block", "set_id", "dropped_lines"]
    got = got.collect()
    assert len(got) == len(rows)
    for row in got:
        assert (row.text, row.dropped_lines) == expected[row.doc_id], row.doc_id
    assert without_recurring_lines(documents([])).count() == 0


def test_a_long_notice_in_short_documents_goes_and_near_copies_stay(documents):
    """Made-up texts: a notice of 60 words beside 5 own ones, and copies with one line changed each."""
    rng = random.Random(4)

    def own(n):
        return " ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(n))

    notice, article = own(60), [own(20) for _ in range(10)]
    rows = [(k, f"{own(5)}\n{notice}") for k in range(30)]
    copies = [(100 + k, "\n".join([*article[:k], own(20), *article[k + 1 :]])) for k in range(10)]
    got = {r.doc_id: r.text for r in without_recurring_lines(documents(rows + copies)).collect()}
    assert got == {k: text.split("\n")[0] for k, text in rows} | dict(copies)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(n))


@pytest.mark.parametrize("notices, paragraphs", [(4, 1), (6, 2), (4, 2), (8, 3)])
def test_pages_that_share_notices_are_no_copies(documents, notices, paragraphs):
    """Made-up pages with own paragraphs of 150 words under the same notices of 8 words."""
    rng = random.Random(5)
    shared = [words(rng, 8) for _ in range(notices)]
    own = {k: [words(rng, 150) for _ in range(paragraphs)] for k in range(60)}
    rows = [(k, "\n".join([*shared[:2], *own[k], *shared[2:]])) for k in own]
    got = {r.doc_id: r.text for r in without_recurring_lines(documents(rows)).collect()}
    assert got == {k: "\n".join(p) for k, p in own.items()}


def test_names_in_short_lines_and_repeated_rows(documents):
    """A repeated row is treated as a single one, also if all of its lines recur."""
    rng = random.Random(6)
    names = [words(rng, 1) for _ in range(12)]
    rows = [(k, f"{words(rng, 30)}\nWritten by {n} for us\n{words(rng, 30)}") for k, n in enumerate(names)]
    expected = {k: "\n".join(text.split("\n")[::2]) for k, text in rows}
    rows += [(50, "Written by nobody for us")] * 3 + [(51, "Written by somebody for us")]
    got = {r.doc_id: r.text for r in without_recurring_lines(documents(rows)).collect()}
    assert got == expected | {50: "Written by nobody for us", 51: "Written by somebody for us"}


def test_equals_a_table_of_all_templates(documents):
    """Lines from a small vocabulary, each compared by length, first words and fields, beside much text of its own."""
    rng = random.Random(8)
    rows = [(k, "\n".join(["".join(rng.choices("klmnop", k=9)) + " " + words(rng, 80),
                           *(" ".join(rng.choice(["a", "b", "7", "x9"]) for _ in range(rng.randint(1, 7))) for _ in range(6))])) for k in range(40)]

    def templates(line):
        fixed = [w if w.isalpha() else "*" for w in line.split()]
        rest = len(fixed) - 2
        if len(fixed) < 5:
            return {tuple(fixed)}
        return {(k, *(w if at < 2 or (at - 2) * 3 // rest != k else "?" for at, w in enumerate(fixed))) for k in range(3)}

    found = {}
    for k, text in rows:
        for line in text.split("\n"):
            for t in templates(line):
                found.setdefault(t, set()).add(k)
    expected = {k: "\n".join(x for x in text.split("\n") if all(len(found[t]) < 5 for t in templates(x))) for k, text in rows}
    assert {r.doc_id: r.text for r in without_recurring_lines(documents(rows)).collect()} == expected
    assert len({t.count("\n") for t in expected.values()}) > 2

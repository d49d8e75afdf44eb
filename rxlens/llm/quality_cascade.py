"""Quality rules as a cascade: the rule that rejects most for its cost is asked first.

All text work is done by built-in functions. Counts that every document gets are computed once;
further rules look at a document only until one rejects it.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
SAMPLE_DOCUMENTS = 300
SAMPLE_CHARS = 20_000
SAMPLE_REPEATS = 20


def share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


def default_rules() -> dict[str, Column]:
    """Conditions under which a document is rejected, over its text and its counts.

    They find tables and markup (many symbols), text that is hardly letters or mostly capitals, broken or
    endless words, exclamations, words said over and over, and documents made of the same lines.
    """
    text = F.col("text")
    return {
        "symbols": share(F.col("n_symbols"), F.col("n_words")) > 0.1,
        "word_length": ~share(F.col("word_chars"), F.col("n_words")).between(2, 20),
        "repeated_lines": share(F.col("n_dup_lines"), F.regexp_count(text, F.lit(r"\n")) + 1) > 0.5,
        "letters": _let(F.regexp_count(text, F.lit(r"\p{L}")), lambda letters: (letters < 0.5 * F.col("word_chars")) | (
            F.regexp_count(text, F.lit(r"\p{Lu}")) > 0.5 * letters)),
        "exclamations": share(F.regexp_count(text, F.lit("!!")), F.col("n_words")) > 0.2,
        "stammer": share(F.regexp_count(text, F.lit(r"(?<!\S)(\S+)(?:\s\1){3}(?!\S)")), F.col("n_words")) > 0.05,
    }


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside five-word windows that occur twice or more."""
    def covered(windows: Column) -> Column:
        pairs = F.array_sort(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        last = F.size(windows) - 1
        twice = _let(pairs, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, k: (F.when(k > 0, F.get(s, k - 1)["h"] == x["h"]).otherwise(False))
                     | (F.when(k < last, F.get(s, k + 1)["h"] == x["h"]).otherwise(False))),
            lambda x: x["k"])))
        start = F.struct(F.lit(0).alias("n"), F.lit(-5).alias("at"))
        return F.aggregate(twice, start, lambda a, k: F.struct((a["n"] + F.least(F.lit(5), k - a["at"])).alias("n"), k.alias("at")),
                           lambda a: a["n"])

    def hashed(w: Column) -> Column:
        starts = F.when(F.size(w) >= 5, F.sequence(F.lit(0), F.size(w) - 5)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(5))))

    return _let(F.transform(words, lambda x: F.xxhash64(x)), lambda w: _let(hashed(w), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    counts = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeat_words(w).cast("long").alias("n_repeat_words"),
    ))
    counted = docs.withColumns({
        "__counts": counts,
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")),
    })
    names = ["n_words", "word_chars", "n_repeat_words"]
    counted = counted.withColumns({n: F.col("__counts")[n] for n in names}).drop("__counts")
    return counted.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def cascade_order(docs: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by falling rejections per second, measured on the start of those of up to
    SAMPLE_DOCUMENTS documents that pass the base counts, as only they meet the rules. The order
    decides the cost of a run, never its result."""
    spark = docs.sparkSession
    rows = docs.select(F.substring("text", 1, SAMPLE_CHARS).alias("text")).take(SAMPLE_DOCUMENTS)
    if not rows:
        return list(rules)
    sample = with_counts(spark.createDataFrame([tuple(r) for r in rows], "text string").coalesce(1)).where("not base_failed")
    sample = sample.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(SAMPLE_REPEATS)))).persist()

    def measured(rule: Column) -> tuple[int, float]:
        began = time.perf_counter()
        return sample.where(rule).count(), time.perf_counter() - began

    try:
        measured(F.col("copy") > 0)
        idle = measured(F.col("copy") > 1)[1]
        gain = {}
        for name, rule in rules.items():
            rejected, seconds = measured(rule)
            gain[name] = rejected / max(seconds - idle, 1e-3)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: -gain[name])


def judged(docs: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """``docs`` (with a text column) with the counts of :func:`with_counts` and ``kept``.

    A document is kept if the base counts and all rules let it pass; a rule that gives null lets
    it pass. Null, empty and blank texts have no words and are rejected. Columns of ``docs`` with
    the name of a result column are replaced. Every row is judged by itself, repeated ones too.
    """
    rules = default_rules() if rules is None else rules
    # a chain of cases, since Spark evaluates what several terms of an OR share before the first of them
    kept = F.when(F.col("base_failed"), False)
    for name in cascade_order(docs, rules):
        kept = kept.when(rules[name], False)
    return with_counts(docs).withColumn("kept", kept.otherwise(True))

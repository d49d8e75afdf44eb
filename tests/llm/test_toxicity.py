"""The toxicity classifier: held-out accuracy, swapped groups and odd texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rxlens.llm.toxicity import learn_toxicity, scored


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    got = scored(docs, learn_toxicity(docs, labels.where(~held_out))).join(labels.where(held_out), "doc_id")
    hit, found, real = got.agg(F.sum(F.col("predicted") * F.col("toxic")), F.sum("predicted"), F.sum("toxic")).first()
    assert hit / found > 0.95 and hit / real > 0.78  # about a sixth of the texts marked toxic there hold no telling word


def test_mentioning_a_group_is_not_toxic(spark):
    """Made-up sentences in which insults come with one group's name more often than without."""
    rng = random.Random(2)
    rows = []
    for k in range(3000):
        words = rng.choices(["river", "walks", "home", "stone", "today", "green"], k=8)
        toxic = int(k % 4 == 0)
        words += ["nasty"] * toxic + ["muslims"] * (rng.random() < (0.8 if toxic else 0.1))
        rows.append((k, " ".join(words), toxic))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(df.select("doc_id", "text"), df.select("doc_id", "toxic"))
    tests = [(0, "muslims walk home"), (1, "people walk home"), (2, "nasty people"), (3, None), (4, "")]
    got = {r.doc_id: r for r in scored(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert [got[k].predicted for k in range(5)] == [0, 0, 1, 0, 0]
    assert abs(got[0].score - got[1].score) < 0.05


def test_nothing_to_learn_from(documents):
    docs = documents([(1, "a b"), (2, None), (2, "x " * 200_000)])
    model = learn_toxicity(docs, docs.select("doc_id", F.lit(None).cast("int").alias("toxic")))
    assert [r.score for r in scored(docs, model).collect()] == [0.5] * 3
    assert scored(documents([]), model).count() == 0

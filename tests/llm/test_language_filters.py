"""Language identification: held-out accuracy and odd texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from rxlens.llm.language_filters import _ngrams, identified, learn_filters
from rxlens.llm.textarrays import slices


def test_ngrams_stay_within_their_text():
    texts = ["ab", "", None, "Ü 1!x"]
    grams, bounds = [], None
    for _, data, bounds in slices(pa.array(texts)):
        found, ends = _ngrams(data, bounds)
        grams = [[g.tobytes() for g in found[a:b]] for a, b in zip(ends, ends[1:])]
    assert grams[0][:3] == [b" ab ", b"ab  ", b"b   "]
    assert all(len(g) == len((t or "").encode()) + 4 for g, t in zip(grams, texts))
    assert b" \xc3\x9c " in grams[3]


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identified(docs.where(held_out), learn_filters(docs.where(~held_out)))
    right = found.join(docs, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_texts(spark, documents):
    """Made-up sentences in two languages."""
    rows = [(0, "der die das und nicht", "de"), (1, "the and that with this", "en"), (2, None, "en"), (3, "plain text", None)]
    filters = learn_filters(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert filters.languages == ["de", "en"] and np.all(filters.chance < 0.01)
    odd = [(1, None), (2, ""), (3, " 12 !?\n"), (4, "und"), (5, "THE"), (6, "Жук"), (7, "x"), (4, "und"), (8, "this " * 300_000)]
    got = identified(documents(odd), filters).select("doc_id", "lang_pred", "score").collect()
    assert sorted((r.doc_id, r.lang_pred) for r in got) == [
        (1, "und"), (2, "und"), (3, "und"), (4, "de"), (4, "de"), (5, "en"), (6, "de"), (7, "de"), (8, "en")]
    assert all(0 <= r.score <= 1 for r in got)
    nothing = learn_filters(documents([]))
    assert identified(documents(odd), nothing).where("lang_pred <> 'und' or score <> 0").count() == 0

"""The pipeline on the small tables, and each stage on odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_documents_columns(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.dtypes == docs.dtypes, name
        assert 0 < out.count() <= docs.count()
    assert corpus_pipeline.run(spark, f"{data_root}/sf0.001").count() > 0
    assert corpus_pipeline.run(spark, f"{data_root}/odd").count() > 0


def test_stages_take_odd_and_no_rows(spark, documents):
    odd = [(1, None), (2, ""), (3, "x"), (4, "same text here " * 4), (5, "same text here " * 4)]
    for rows in (odd, []):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, documents(rows), "").count() >= 0


def test_one_of_each_group_stays(spark, documents):
    text = " ".join(f"word{k}" for k in range(60))
    docs = documents([(7, text), (3, text), (5, text + " more"), (9, None), (8, None), (1, "other text")])
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()) == [1, 3, 8, 9]

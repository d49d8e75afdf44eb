"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is written and read
again as the next one's documents. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.llm.jobs import read, tokenizer_file
from rxlens.llm.line_templates import without_recurring_lines
from rxlens.llm.mixing import mixed
from rxlens.llm.ngram_join import similar_documents
from rxlens.llm.packing import binary_sequences
from rxlens.llm.quality_cascade import judged
from rxlens.llm.staging import staged


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judged(docs).where("kept").select(docs.columns)


def unique_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the lines that recur across them."""
    return without_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of documents linked by 80% common five-word n-grams, the one with the smallest doc_id."""
    extra = similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def balanced_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """A sample with slightly flattened shares of sources, languages and topics."""
    return mixed(docs)


def sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Training sequences of power-of-two lengths up to 2048 ids."""
    return binary_sequences(docs, tokenizer_file("byte_bpe_50k.json"), 1)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", unique_lines),
    ("near copies", one_of_each_group),
    ("source mix", balanced_sources),
    ("packing", sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs

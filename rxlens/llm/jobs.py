"""Jobs over the tables of a text corpus; each takes (spark, source_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.llm import quality_cascade
from rxlens.llm.language_filters import identified, learn_filters
from rxlens.llm.line_templates import without_recurring_lines
from rxlens.llm.mixing import sampling_plan
from rxlens.llm.ngram_join import similar_documents
from rxlens.llm.packing import binary_sequences
from rxlens.llm.repeated_passages import without_repeated_passages
from rxlens.llm.staging import new_folder
from rxlens.llm.token_files import read_token_files, write_token_files
from rxlens.llm.toxicity import learn_toxicity, scored
from rxlens.llm.word_classes import learn_classes, log_probabilities


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's chance in a mix with slightly flattened sources, languages and topics, and whether it is drawn."""
    return sampling_plan(read(spark, source_dir, "documents")).select(
        "document.doc_id", "document.source", "document.lang", "topic", "n_tokens", "probability", "selected")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it passes the quality rules."""
    return quality_cascade.judged(read(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word n-grams."""
    return similar_documents(read(spark, source_dir, "documents"), width=4, percent=85)


def unique_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    return without_recurring_lines(read(spark, source_dir, "documents").select("doc_id", "text"))


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read(spark, source_dir, "documents")
    held_out = fold(5) == 0
    found = identified(docs, learn_filters(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log10 probability of every text by word counts and by word classes, learned from four fifths."""
    docs = read(spark, source_dir, "documents")
    held_out = fold(5) == 1
    found = log_probabilities(docs, learn_classes(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the corpus as packed token ids and lists each document's place and checksum as read back."""
    path = new_folder(spark, "token-files")
    write_token_files(read(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 2, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of two thirds of them."""
    docs = read(spark, source_dir, "documents")
    held_out = fold(3) == 1
    model = learn_toxicity(docs, read(spark, source_dir, "labels").where(~held_out))
    return scored(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pieces of every document in power-of-two training sequences of up to 2048 ids."""
    pieces = binary_sequences(read(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def unrepeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie in passages of 50 words that an earlier one has, and a checksum of the others."""
    return without_repeated_passages(read(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

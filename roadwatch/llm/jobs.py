"""Corpus jobs over a folder of parquet tables: each applies one operator to a whole table.

The jobs return narrow rows (ids, counts, digests) that are easy to compare between runs;
the operators themselves return texts, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.bpe import decoded, encoded, token_counts
from roadwatch.llm.fingerprints import fingerprint_groups
from roadwatch.llm.language_model import language_scores
from roadwatch.llm.line_frequency import line_rules
from roadwatch.llm.near_duplicates import near_duplicate_groups
from roadwatch.llm.nearest import nearest
from roadwatch.llm.packing import measured, packed
from roadwatch.llm.page_text import page_texts
from roadwatch.llm.personal_data import personal_data
from roadwatch.llm.repeats import repeated_passages
from roadwatch.llm.source_divergence import source_divergence
from roadwatch.sources.tables import read_table


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return read_table(spark, tables_dir, "documents")


def tokenizer_file(kind: str = "json") -> str:
    """The English byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names, as a tokenizer (``json``) or as ranks (``tiktoken``)."""
    return os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{kind}")


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document; boilerplate lines are those many documents of a source hold."""
    return line_rules(read_documents(spark, tables_dir).select("doc_id", "source", "text")).drop("removed_lines")


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat a passage of an earlier one, as counts and a digest of what is left."""
    found = repeated_passages(read_documents(spark, tables_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with a multilingual vocabulary and decoded again, as digests."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = decoded(encoded(read_documents(spark, tables_dir).select("doc_id", "text"), ranks), ranks)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a 512-token context."""
    documents = read_documents(spark, tables_dir).select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    found = token_counts(documents, tokenizer_file())
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document stands for its group."""
    return near_duplicate_groups(read_documents(spark, tables_dir).select("doc_id", "text"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    return packed(measured(read_documents(spark, tables_dir), tokenizer_file("tiktoken"))).withColumnRenamed("id", "doc_id")


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the fixed forms, and all spans."""
    found = personal_data(read_documents(spark, tables_dir).select("doc_id", "text"))
    counts = ["n_email", "n_ip", "n_card", "n_phone"]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def learned_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance under a language model of the documents; one in seven is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    return language_scores(read_documents(spark, tables_dir).select("doc_id", "text"), held_out)


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_texts(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"))


def fingerprint_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The similarity fingerprint of every document and the smallest id that near fingerprints lead to."""
    found = fingerprint_groups(read_documents(spark, tables_dir).select("doc_id", "text"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the vocabulary of each source lies from the others of its language, and its most typical terms."""
    return source_divergence(read_documents(spark, tables_dir))

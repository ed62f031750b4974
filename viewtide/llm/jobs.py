"""The operations with their production parameters, over a folder of Parquet tables.

Every job takes ``(spark, tables_dir)``, works on whole tables and returns all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm import (
    chat_format,
    decontamination,
    hard_negatives,
    host_rules,
    language_model,
    manifest,
    mixing,
    near_duplicates,
    packing,
    quality,
    token_counts,
    toxicity,
    url_filter,
)
from viewtide.llm.common import fold, read

#: Curated rules on hosts and paths.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fluently each document reads to a network trained on all of them."""
    return language_model.pseudo_likelihood(read(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document."""
    return token_counts.count_tokens(read(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of each document in a mix of 150 % of all words, weighted 5, 2, 1 by source."""
    return mixing.mix(read(spark, tables_dir, "documents"), weights=(5, 2, 1), share=1.5, cap=2)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, hits and benchmark items per document, for runs of ten words."""
    return decontamination.contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), 10)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their two-word shingles."""
    return near_duplicates.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=2, percent=80)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict per page; the record shown on a page is bad if labelled poor or toxic."""
    bad = F.greatest(1 - F.col("quality"), F.col("toxic"))
    outcomes = read(spark, tables_dir, "labels").select(F.col("doc_id").alias("record"), bad.alias("bad"))
    return url_filter.judge_urls(read(spark, tables_dir, "pages"), outcomes, URL_RULES)


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdicts per document, with its source as the host."""
    return host_rules.apply_host_rules(read(spark, tables_dir, "documents"), host="source")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read turns and learnt text back from the result."""
    return chat_format.read_back(chat_format.format_chats(turns))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score per document; a third of the labels is held out."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    return toxicity.score_documents(docs, labels, held_out=fold("doc_id", 3) == 1)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score per document; a fifth of the labels is held out."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    return quality.score_documents(docs, labels, held_out=fold("doc_id", 5) == 0)


def audited_documents(docs: DataFrame) -> DataFrame:
    """Whether each document, as ``received``, still proves to be part of the dataset."""
    return manifest.audit(docs)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    packed = packing.pack(read(spark, tables_dir, "documents"), size=4096)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Ten hard negatives for each of five positives, for every hundredth row as an anchor."""
    return hard_negatives.hard_negatives(embeddings, is_anchor=F.col("vec_id") % 100 == 0)

"""Helpers that several operations on documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.operators.sizing import broadcast_if_small

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold(key: str, modulus: int) -> Column:
    """Which of ``modulus`` folds a row belongs to, from its key alone."""
    return F.crc32(F.col(key).cast("string")) % modulus


def row_key() -> Column:
    """A number for a document that doesn't rest on its id alone, which may be null or repeated."""
    return F.xxhash64("doc_id", "text")


def words(text: str) -> Column:
    """The words of a text column, as an array; none for a null text."""
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), WORD_BREAK), "")


def labelled(docs: DataFrame, labels: DataFrame, label: str, in_fold: Column, how: str = "inner") -> DataFrame:
    """All documents with a label, as ``label``; with ``how="left"`` the others too, with null.

    A document labelled twice counts once, with its highest label.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & in_fold)
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    return docs.join(broadcast_if_small(known), "doc_id", how)

"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage before it kept.
All but the last return the columns of the documents, extra ones included.  Ids may be null
or repeated: rows are told apart by id and text together.  Null, empty and
blank texts are neither toxic, copies nor benchmark passages; they leave with the poor
documents or, having no words, with the mix.  Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm import decontamination, mixing, near_duplicates, quality, toxicity
from viewtide.llm.common import read, row_key
from viewtide.operators.sizing import broadcast_if_small
from viewtide.session import materialize, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the threshold of their language."""
    model, thresholds = toxicity.fit(docs, read(spark, tables_dir, "labels"), F.lit(True))
    score = toxicity.toxicity_score(model, "text", spark)
    return docs.where(~toxicity.is_toxic(score, F.col("lang"), thresholds))


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score below 0.3 for quality."""
    model = quality.fit(docs, read(spark, tables_dir, "labels"), F.lit(True))
    return docs.where(quality.quality_score(model, "text", spark) >= 0.3)


def _keyed(docs: DataFrame) -> DataFrame:
    """``source`` and ``text``, with the key of the row in place of its id."""
    return docs.select(row_key().alias("doc_id"), *[c for c in ("source", "text") if c in docs.columns])


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose keys are in ``dropped``."""
    dropped = dropped.select(F.col("doc_id").alias("dropped_key")).distinct()
    return docs.join(broadcast_if_small(dropped), row_key() == F.col("dropped_key"), "left_anti")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    Of rows that repeat both id and text, one stays.
    """
    found = saved(near_duplicates.near_duplicates(_keyed(docs)), "near-duplicates")
    kept = _without(docs, found.where("NOT kept"))
    repeated = materialize(found.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    key = repeated.select(F.col("doc_id").alias("repeated_key"))
    again = kept.join(broadcast_if_small(key), row_key() == F.col("repeated_key"), "left_semi").dropDuplicates(["doc_id", "text"])
    return _without(kept, repeated).union(again)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    found = decontamination.contamination(_keyed(docs), read(spark, tables_dir, "benchmark"))
    return _without(docs, saved(found.where("contaminated"), "dropped-passages"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's target asks for, numbered by ``copy``.

    ``copy`` takes the place of a column of that name.
    """
    taken = mixing.mix(_keyed(docs)).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    taken = broadcast_if_small(saved(taken, "mixing-copies")).alias("taken")
    columns = [F.col(f"docs.`{name}`") for name in docs.columns if name != "copy"]
    numbers = F.explode(F.sequence(F.lit(1), F.col("taken.copies"))).alias("copy")
    key = F.xxhash64("docs.doc_id", "docs.text")
    return docs.alias("docs").join(taken, key == F.col("taken.doc_id")).select(*columns, numbers)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_copies),
    ("benchmark_passages", drop_benchmark_passages),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written before the next begins."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs

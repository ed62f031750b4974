"""Stored summaries of the pages seen in each hour, to count distinct pages over any hours.

A summary is a mergeable sketch per domain and hour.  A range of hours merges their sketches, so
a page seen in several hours counts once and no dump is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions import hours as H

#: Sketches of up to 2^13 values, with a relative standard error near 1.1 %; small sets are all but exact.
SIZE = 13
SKETCH_SCHEMA = "hour_ts timestamp_ntz, domain string, pages binary, hour string"


def sketch_pages(records: DataFrame) -> DataFrame:
    """``(hour_ts, domain, pages)``: a sketch of the distinct pages per domain and hour.

    Pages are marked with a character first, as sketches skip empty texts.
    """
    marked = F.concat(F.lit("p"), F.col("page"))
    return records.groupBy("hour_ts", "domain").agg(F.hll_sketch_agg(marked, SIZE).alias("pages"))


def write_sketches(sketches: DataFrame, path: str) -> None:
    """Write sketches to a folder per hour; the hours written replace theirs, all others stay."""
    writer = sketches.withColumn("hour", H.hour_label(F.col("hour_ts"))).repartition("hour").write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(path)


def read_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SKETCH_SCHEMA).parquet(path)


def distinct_pages(requested: DataFrame, sketches: DataFrame) -> DataFrame:
    """Estimated distinct pages of each domain over the hours ``(request_id, hour_ts)`` asked for."""
    asked = requested.withColumn("hour", H.hour_label(F.col("hour_ts"))).select("request_id", "hour").distinct()
    merged = sketches.join(asked, "hour").groupBy("request_id", "domain").agg(F.hll_union_agg("pages").alias("pages"))
    return merged.select("request_id", "domain", F.hll_sketch_estimate("pages").cast("double").alias("approx_pages"))

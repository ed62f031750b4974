"""Long-term archive of page views: a row per page and day, with its views hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.operators.sizing import broadcast_if_small
from viewtide.session import saved

ARCHIVE_SCHEMA = (
    "domain string, page string, hourly_views array<bigint>, views bigint, response_size bigint, day date"
)
HOURS = range(24)


def pack_days(records: DataFrame) -> DataFrame:
    """One row per day, domain and page; ``hourly_views`` lists the views of hours 0 to 23.

    An hour in which the page has no record counts 0; an hour without records of any page
    is null, so a missing dump can be told from a quiet hour.
    """
    in_hour = lambda h: F.sum(F.when(F.hour("hour_ts") == h, F.col("views")))
    packed = records.groupBy(F.col("hour_ts").cast("date").alias("day"), "domain", "page").agg(
        F.array(*map(in_hour, HOURS)).alias("hourly_views"),
        F.sum("views").alias("views"),
        F.sum("response_size").alias("response_size"),
    )
    packed = saved(packed, "packed-days")
    seen = F.array(*(F.count(F.get("hourly_views", F.lit(h))) > 0 for h in HOURS))
    days = packed.groupBy("day").agg(seen.alias("seen"))
    filled = F.zip_with("hourly_views", "seen", lambda v, s: F.coalesce(v, F.when(s, F.lit(0).cast("bigint"))))
    return packed.join(broadcast_if_small(days), ["day"]).select(
        "day", "domain", "page", filled.alias("hourly_views"), "views", "response_size"
    )


def write_archive(packed: DataFrame, path: str) -> None:
    """Write packed days, each to its own ``day=`` folder; other days there stay as they are.

    Rows are laid out by day, domain and page: files stay few, compress well and are
    skipped by readers of other domains.
    """
    key = ["day", "domain", "page"]
    ordered = packed.repartitionByRange(*key).sortWithinPartitions(*key)
    writer = ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's rows; a filter on ``day`` reads only the folders of those days."""
    columns = ["day", "domain", "page", "hourly_views", "views", "response_size"]
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select(*columns)

"""Bursts of page views, found while dump files land.

A page is busy in an hour when it has far more views than it usually had in the day before.  A
new or late file changes the verdict on its own hour and on those of the day after it, so a
refresh recomputes these hours only, from page totals that are stored per hour.  Busy hours are
joined to bursts when they are read; the result is the same in whatever order files arrived.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.functions import hours as H
from viewtide.operators.blacklist import exclude_blacklisted
from viewtide.operators.ranking import sum_page_totals
from viewtide.operators.sizing import broadcast_if_small
from viewtide.session import saved, small_tasks
from viewtide.streaming import arrival

TOTALS, BUSY, DUMPED, HANDLED = "page-totals", "busy-hours", "dumped-hours", "arrivals"
PAGE_HOURS = "hour_ts timestamp_ntz, domain string, page string, views bigint, hour string"


def _replace_hours(rows: DataFrame, hours: Sequence[dt.datetime], path: str) -> None:
    """Replace the folders of ``hours``.  Each gets a row without a page, so that an hour without others is replaced too.

    Within an hour the most viewed pages come first.  Parquet keeps the range of views of each stretch
    of rows, so looking for much viewed pages skips the many others.
    """
    marks = rows.sparkSession.createDataFrame([(h, None, None, 0, None) for h in hours], PAGE_HOURS).drop("hour")
    labelled = rows.select(marks.columns).union(marks).withColumn("hour", H.hour_label(F.col("hour_ts")))
    ordered = labelled.hint("rebalance", "hour").sortWithinPartitions("hour", F.desc("views"))
    writer = ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with small_tasks(rows.sparkSession, arrival.SORTED_TOGETHER):
        writer.partitionBy("hour").parquet(path)


def _read_hours(spark: SparkSession, path: str, hours: Sequence[dt.datetime] | None = None) -> DataFrame:
    rows = spark.read.schema(PAGE_HOURS).parquet(path)
    if hours is not None:
        rows = rows.where(F.col("hour").isin([f"{h:%Y%m%d-%H}" for h in hours]))
    return rows.where(F.col("domain").isNotNull()).drop("hour")


def _dumped_hours(spark: SparkSession, root: str) -> list[dt.datetime]:
    rows = spark.read.schema("hour_ts timestamp_ntz").parquet(os.path.join(root, DUMPED))
    return sorted(r["hour_ts"] for r in rows.distinct().collect())


def busy_pages(totals: DataFrame, dumped_before: dict[dt.datetime, int], least: int, times: int, span: int) -> DataFrame:
    """The pages that are busy in the given hours: ``hour_ts, domain, page, views``.

    ``dumped_before`` tells for each hour how many of the ``span`` hours before it have a dump.  A busy
    page has at least ``least`` views and more than ``times`` its average over those.
    """
    asked = totals.sparkSession.createDataFrame([(h, n) for h, n in dumped_before.items() if n], "hour_ts timestamp_ntz, before int")
    often = saved(totals.where(F.col("views") >= least).join(F.broadcast(asked), "hour_ts"), "often-viewed")
    past = totals.select("domain", "page", F.col("hour_ts").alias("past_hour"), F.col("views").alias("past_views"))
    since = F.col("hour_ts") - F.make_dt_interval(hours=F.lit(span))
    joined = past.join(broadcast_if_small(often), ["domain", "page"]).where(F.col("past_hour").between(since, F.col("hour_ts")))
    # The hour itself is among the rows, so pages that are new that day are not lost.
    exact = "decimal(38,0)"
    earlier = F.sum(F.when(F.col("past_hour") < F.col("hour_ts"), F.col("past_views")).otherwise(0).cast(exact))
    compared = joined.groupBy("hour_ts", "domain", "page", "views", "before").agg(earlier.alias("earlier"))
    busy = F.col("views").cast("decimal(19,0)") * F.col("before") > F.col("earlier") * times
    return compared.where(busy).select("hour_ts", "domain", "page", "views")


def refresh_bursts(
    spark: SparkSession, staging_path: str, keys: DataFrame, root: str, least: int = 1000, times: int = 5, span: int = 24
) -> list[dt.datetime]:
    """Take the newly staged files into account; returns the hours that were judged anew.

    Everything under ``root`` is replaced by whole hours, and arrivals are marked as handled last,
    so a refresh that was cut short is simply repeated.
    """
    handled = os.path.join(root, HANDLED)
    new = arrival.new_arrivals(spark, staging_path, handled)
    changed = sorted({r["hour_ts"] for r in new if r["valid"]})
    judged: list[dt.datetime] = []
    if changed:
        kept = exclude_blacklisted(arrival.read_staged(spark, staging_path, changed), keys)
        _replace_hours(sum_page_totals(kept).drop("response_size"), changed, os.path.join(root, TOTALS))
        spark.createDataFrame([(h,) for h in changed], "hour_ts timestamp_ntz").coalesce(1).write.mode("append").parquet(os.path.join(root, DUMPED))
        dumped, hour = set(_dumped_hours(spark, root)), dt.timedelta(hours=1)
        judged = sorted(dumped & {h + i * hour for h in changed for i in range(span + 1)})
        before = {h: sum(h - i * hour in dumped for i in range(1, span + 1)) for h in judged}
        needed = dumped & {h - i * hour for h in judged for i in range(span + 1)}
        totals = _read_hours(spark, os.path.join(root, TOTALS), sorted(needed))
        _replace_hours(busy_pages(totals, before, least, times, span), judged, os.path.join(root, BUSY))
    if new:
        arrival.mark_handled(spark, handled, new)
    return judged


def read_bursts(spark: SparkSession, root: str) -> DataFrame:
    """The bursts found so far: per page, each run of busy hours with no other dumped hour in between.

    Returns domain, page, first_hour, last_hour, busy_hours, views and peak_views.
    """
    numbers = list(enumerate(_dumped_hours(spark, root)))
    numbered = F.broadcast(spark.createDataFrame(numbers, "number int, hour_ts timestamp_ntz"))
    busy = _read_hours(spark, os.path.join(root, BUSY)).join(numbered, "hour_ts")
    own = F.row_number().over(Window.partitionBy("domain", "page").orderBy("number"))
    runs = busy.withColumn("run", F.col("number") - own).groupBy("domain", "page", "run")
    return runs.agg(
        F.min("hour_ts").alias("first_hour"),
        F.max("hour_ts").alias("last_hour"),
        F.count("*").alias("busy_hours"),
        F.sum("views").alias("views"),
        F.max("views").alias("peak_views"),
    ).drop("run")

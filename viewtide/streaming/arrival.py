"""Process dump files as they land.

A dump file is one whole hour, and the file source never splits a file across
micro-batches, so the stream itself stays stateless: it parses each arriving
file and appends typed rows to a staging table partitioned by hour (with
malformed lines, marked as such).  The file sink and its checkpoint make
that exactly once: a restart neither loses nor repeats a file, and a file that
lands late or out of order is simply picked up by the next trigger.

Work that needs a whole hour -- the top-pages report, per-domain totals --
then runs as a batch over the staged hours that changed, so a late file only
recomputes its own hour.  Every staged line is labelled with the micro-batch that
brought it, and a refresh reads only the batches since the one before, however
much was staged earlier.  Nothing here keeps per-page state in the stream, and no
Python callback runs inside it.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from viewtide.functions import hours as H
from viewtide.operators import parse
from viewtide.operators.blacklist import exclude_blacklisted
from viewtide.plans import analytics, backfill, hourly
from viewtide.session import counts_from_footers, small_tasks
from viewtide.sources.dumps import with_dump_hour

#: Compressed lines that a task sorts by hour; sorting takes about 30 times that much memory.
SORTED_TOGETHER = "16m"
LINE_SCHEMA = StructType([StructField("file_name", StringType()), StructField("line", StringType())])
STAGED_COLUMNS = ["file_name", "hour_ts", "domain", "page", "views", "response_size"]
STAGING_SCHEMA = (
    "file_name string, hour_ts timestamp_ntz, domain string, page string, views bigint, "
    "response_size bigint, bad_line string, bad_field string, hour string, arrival bigint"
)


def dump_line_stream(spark: SparkSession, landing: str, fmt: str = "parquet") -> DataFrame:
    """A stream of ``file_name, line`` rows from files landing in ``landing``.

    ``fmt='text'`` reads raw (gzip) dump files, naming each line's file from
    its metadata; ``'parquet'`` reads landed ``(file_name, line)`` files.
    Files must be moved into place whole.
    """
    if fmt == "text":
        raw = spark.readStream.format("text").option("lineSep", "\n").load(landing)
        return raw.select(
            F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
        )
    return spark.readStream.schema(LINE_SCHEMA).parquet(landing)


def start_staging(lines: DataFrame, staging_path: str, checkpoint_root: str) -> list[StreamingQuery]:
    """Start the staging of a dump-line stream; it drains what has landed and stops.

    One stream reads each file once and writes all its lines to
    ``staging_path``, partitioned by ``hour=yyyyMMdd-HH`` and by ``arrival``, the time
    of the micro-batch, which a repeated batch keeps.  Malformed lines are
    written too, whole and with the field at fault.  Which files and hours have
    arrived follows from the staged lines, so no hour can count as arrived
    without them.
    """
    # A task sorts its lines by hour before it writes them, so each gets a bounded number.
    annotated = parse.annotate_lines(with_dump_hour(lines).hint("rebalance", "hour_ts"))
    bad = ~parse.is_well_formed()
    staged = annotated.select(
        *STAGED_COLUMNS,
        F.when(bad, F.col("line")).alias("bad_line"),
        F.when(bad, parse.field_at_fault()).alias("bad_field"),
        H.hour_label(F.col("hour_ts")).alias("hour"),
        F.unix_millis(F.current_timestamp()).alias("arrival"),
    )
    writer = (
        staged.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(checkpoint_root, "staging"))
        .trigger(availableNow=True)
        .partitionBy("hour", "arrival")
    )
    with small_tasks(lines.sparkSession, SORTED_TOGETHER):
        return [writer.start(staging_path)]


def drain(queries: list[StreamingQuery]) -> None:
    """Wait until each query has processed everything that had landed when it started."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))


def _all_staged(spark: SparkSession, staging_path: str) -> DataFrame:
    """Everything staged so far; empty before the first file."""
    try:
        return spark.read.schema(STAGING_SCHEMA).parquet(staging_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STAGING_SCHEMA)


def read_staged(spark: SparkSession, staging_path: str, hours=None) -> DataFrame:
    """The valid staged rows as a batch DataFrame, optionally only the given hours.

    Hours are selected by their partition folder, so other hours are not read.
    """
    staged = _all_staged(spark, staging_path).where(F.col("bad_line").isNull())
    if hours is not None:
        staged = staged.where(F.col("hour").isin([f"{h:%Y%m%d-%H}" for h in hours]))
    return staged.select(*STAGED_COLUMNS)


def read_quarantine(spark: SparkSession, staging_path: str) -> DataFrame:
    """The malformed lines staged so far, with the field at fault."""
    staged = _all_staged(spark, staging_path).where(F.col("bad_line").isNotNull())
    return staged.select("file_name", "hour_ts", F.col("bad_line").alias("line"), "bad_field")


def new_arrivals(spark: SparkSession, staging_path: str, handled_path: str) -> list:
    """``(file_name, hour_ts, arrival, valid)`` of the files staged since the last refresh.

    ``handled_path`` lists the arrivals of earlier refreshes; their partitions are not read.
    ``valid`` tells whether the file has a well-formed line.  An hour has one dump file, so
    names follow from the partitions, and counts from the footers: no staged line is read.
    """
    handled = [r["arrival"] for r in _handled(spark, handled_path).distinct().collect()]
    with counts_from_footers(spark):
        fresh = _all_staged(spark, staging_path).where(~F.col("arrival").isin(handled))
        counts = fresh.groupBy("hour", "arrival").agg(F.count("*").alias("lines"), F.count("bad_field").alias("bad"))
        named = counts.withColumn("file_name", F.concat(F.lit("pageviews-"), "hour", F.lit("0000.gz")))
        hour = H.dump_hour_unchecked(F.col("file_name")).alias("hour_ts")
        return named.select("file_name", hour, "arrival", (F.col("lines") > F.col("bad")).alias("valid")).collect()


def _handled(spark: SparkSession, handled_path: str) -> DataFrame:
    try:
        return spark.read.schema("arrival bigint").parquet(handled_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "arrival bigint")


def mark_handled(spark: SparkSession, handled_path: str, files: list) -> None:
    """Record that a refresh has dealt with these new arrivals; to be called when its results are written."""
    arrivals = [(a,) for a in sorted({r["arrival"] for r in files})]
    spark.createDataFrame(arrivals, "arrival bigint").coalesce(1).write.mode("append").parquet(handled_path)


def report_new_hours(
    spark: SparkSession,
    staging_path: str,
    keys: DataFrame,
    progress_path: str,
    reports_root: str,
    run_id: int = 0,
) -> list:
    """Report every staged hour not yet in the progress table, then record those hours.

    Hours completed earlier -- by this stream or by batch runs -- are never
    reported again, even when their file arrives later.  ``arrivals`` under
    ``reports_root`` lists what earlier calls have dealt with.
    """
    handled_path = os.path.join(reports_root, "arrivals")
    new = new_arrivals(spark, staging_path, handled_path)
    if not new:
        return []
    arrived = {r["hour_ts"] for r in new}
    done = backfill.completed_hours(backfill.read_progress(spark, progress_path))
    done = done.where(F.col("hour_ts").between(F.lit(min(arrived)), F.lit(max(arrived))))
    hours = sorted(arrived - {r["hour_ts"] for r in done.collect()})
    if hours:
        records = read_staged(spark, staging_path, hours)
        kept = exclude_blacklisted(records.drop("file_name"), keys)
        backfill.write_reports(hourly.top_pages_report(kept), reports_root, hours)
        backfill.record_completed(spark, progress_path, hours, run_id)
    mark_handled(spark, handled_path, new)
    return hours


def refresh_domain_totals(
    spark: SparkSession, staging_path: str, keys: DataFrame, totals_path: str, seen_path: str
) -> list:
    """Recompute per-domain totals for the hours whose files arrived since the last refresh.

    ``seen_path`` lists the arrivals already counted.  Only new arrivals and the changed
    hours' staging partitions are read, and the totals table, partitioned by hour, is
    overwritten for those hours only, so a late file updates its own hour only.
    """
    new = new_arrivals(spark, staging_path, seen_path)
    if not new:
        return []
    hours = sorted({r["hour_ts"] for r in new})
    records = read_staged(spark, staging_path, hours)
    kept = exclude_blacklisted(records.drop("file_name"), keys)
    totals = analytics.domain_hourly_totals(kept).withColumn("hour", H.hour_label(F.col("hour_ts")))
    (
        totals.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("hour")
        .parquet(totals_path)
    )
    mark_handled(spark, seen_path, new)
    return hours


def read_domain_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The per-domain totals table written by ``refresh_domain_totals``."""
    return spark.read.parquet(totals_path).select(
        "hour_ts", "domain", "pages", "lines", "views", "response_size"
    )

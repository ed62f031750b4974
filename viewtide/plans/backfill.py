"""Restartable backfill: report every requested hour that has no result yet.

A run parses its range, leaves out hours in the progress table (a finished
hour is never recomputed, even if its dump or the blacklist changed), checks
that every remaining hour has a dump, and then reads *only* those dumps in one
plan.  Reports are written with dynamic partition overwrite, one ordered text
file per ``hour=yyyyMMdd-HH`` folder, so a rerun after a crash replaces a
partly written hour instead of adding to it.  Only after the reports are
committed are the hours appended to the progress table -- including hours whose
report is empty.

Failures happen before anything is written: invalid range texts, missing dumps
(unless ``on_missing='skip'``, which leaves those hours pending), and
malformed counts, which abort the write job so its output is never committed.

A queue of requests is decided first, as if each ran after the one before it, and
then written in one pass over the dumps per match mode.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from viewtide.functions import hours as H
from viewtide.functions.lines import format_line
from viewtide.operators.parse import MALFORMED_MARK, MalformedInputError, annotate_lines
from viewtide.plans import hourly
from viewtide.plans import requests as R
from viewtide.session import saved
from viewtide.sources.dumps import MAX_LITERAL_NAMES, read_dump_files, with_known_dump_hour

PROGRESS_SCHEMA = StructType(
    [
        StructField("hour_ts", TimestampNTZType()),
        StructField("run_id", LongType()),
        StructField("finished_at", TimestampNTZType()),
    ]
)
REPORT_TEXT_SCHEMA = StructType([StructField("value", StringType()), StructField("hour", StringType())])
REPORT_ROW_SCHEMA = StructType(
    [
        StructField("hour_ts", TimestampNTZType()),
        StructField("domain", StringType()),
        StructField("page", StringType()),
        StructField("views", LongType()),
        StructField("response_size", LongType()),
        StructField("rank", IntegerType()),
    ]
)

LineReader = Callable[[Sequence[str]], DataFrame]


def table_line_reader(dump_lines: DataFrame) -> LineReader:
    """Read the lines of the named files from a ``(file_name, line)`` table.

    Up to ``MAX_LITERAL_NAMES`` names, the file-name filter is a literal set
    pushed down to the scan; longer ranges semi-join a broadcast table of the
    names, whose size is known because the names are.
    """

    def read(names: Sequence[str]) -> DataFrame:
        names = list(names)
        if len(names) <= MAX_LITERAL_NAMES:
            return dump_lines.where(F.col("file_name").isin(names))
        wanted = dump_lines.sparkSession.createDataFrame([(n,) for n in names], "file_name string")
        return dump_lines.join(F.broadcast(wanted), ["file_name"], "left_semi")

    return read


def folder_line_reader(spark: SparkSession, folder: str) -> LineReader:
    """Read the named dump files from a folder, opening no other file."""
    return lambda names: read_dump_files(spark, [f"{folder.rstrip('/')}/{n}" for n in names])


def read_progress(spark: SparkSession, progress_path: str) -> DataFrame:
    """The progress table; empty when it has not been written yet."""
    try:
        return spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PROGRESS_SCHEMA)


def record_completed(
    spark: SparkSession,
    progress_path: str,
    hours: Sequence[dt.datetime],
    run_id: int,
    not_before: dt.datetime = dt.datetime.min,
) -> None:
    """Append finished hours to the progress table.

    ``not_before`` is when their newest dump landed; a clock that runs behind the dump
    folder's must not make the hours look older than their dumps.
    """
    if not hours:
        return
    now = max(not_before, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0))
    rows = [(h, int(run_id), now) for h in sorted(set(hours))]
    spark.createDataFrame(rows, PROGRESS_SCHEMA).write.mode("append").parquet(progress_path)


def completed_hours(progress: DataFrame) -> DataFrame:
    """One row per completed hour."""
    return progress.select("hour_ts").distinct()


LINES_DIR = "lines"
ROWS_DIR = "rows"


def write_reports(
    report: DataFrame, reports_root: str, hours: Sequence[dt.datetime] | None = None
) -> None:
    """Write each hour's report, as ranked rows and as ordered text lines.

    The ranked rows are written first (Parquet under ``rows/hour=yyyyMMdd-HH``);
    that cuts the lineage, so the text lines (``lines/hour=yyyyMMdd-HH``,
    ``domain page views response_size`` by domain then rank) are rendered from
    the small written report instead of recomputing it.  Rows of one hour go to
    one task -- a report holds at most 25 rows per domain -- so each hour is
    one file.  Dynamic overwrite replaces only the hours written, so a rerun
    after a crash leaves no duplicate lines.  ``hours`` names the hours this
    run covers: only those are read back, and what an earlier, unfinished run
    wrote for them goes even if they have no rows now.  Such hours are emptied one
    by one; all others are replaced together.
    """
    spark = report.sparkSession
    if hours is not None:
        report = saved(report, "new-reports")
        filled = {r["hour_ts"] for r in report.select("hour_ts").distinct().collect()}
        empty_written_hours(spark, reports_root, [h for h in hours if h not in filled])
    labelled = report.withColumn("hour", H.hour_label(F.col("hour_ts")))
    rows_path = os.path.join(reports_root, ROWS_DIR)
    (
        labelled.repartition("hour")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("hour")
        .parquet(rows_path)
    )
    written = read_report_rows(spark, reports_root, with_label=True)
    if hours is not None:
        labels = [f"{h:%Y%m%d-%H}" for h in hours]
        written = written.where(F.col("hour").isin(labels))
    lines = written.select(
        "hour",
        "domain",
        "rank",
        format_line(F.col("domain"), F.col("page"), F.col("views"), F.col("response_size")).alias(
            "line"
        ),
    )
    (
        lines.repartition("hour")
        .sortWithinPartitions("hour", "domain", "rank")
        .select("line", "hour")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("hour")
        .text(os.path.join(reports_root, LINES_DIR))
    )


def empty_written_hours(spark: SparkSession, reports_root: str, hours: Sequence[dt.datetime]) -> None:
    """Replace what is written for these hours with empty results.

    Text goes first: its hours are found by their rows, so a stop in between
    leaves nothing that a rerun would miss.
    """
    if not hours:
        return
    written = read_report_rows(spark, reports_root, with_label=True)
    written = written.where(F.col("hour").isin([f"{h:%Y%m%d-%H}" for h in hours]))
    labels = [r["hour"] for r in written.select("hour").distinct().collect()]
    for label in labels:
        lines = spark.createDataFrame([], "line string")
        lines.write.mode("overwrite").text(os.path.join(reports_root, LINES_DIR, f"hour={label}"))
        rows = spark.createDataFrame([], REPORT_ROW_SCHEMA)
        rows.write.mode("overwrite").parquet(os.path.join(reports_root, ROWS_DIR, f"hour={label}"))


def read_report_rows(spark: SparkSession, reports_root: str, with_label: bool = False) -> DataFrame:
    """Written report rows: ``hour_ts, domain, page, views, response_size, rank``."""
    columns = list(REPORT_ROW_SCHEMA.fieldNames()) + (["hour"] if with_label else [])
    schema = StructType(list(REPORT_ROW_SCHEMA.fields) + [StructField("hour", StringType())])
    try:
        return spark.read.schema(schema).parquet(os.path.join(reports_root, ROWS_DIR)).select(*columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).select(*columns)


def read_report_text(spark: SparkSession, reports_root: str) -> DataFrame:
    """Written report lines as ``value``, with the ``hour`` of their folder."""
    try:
        return spark.read.schema(REPORT_TEXT_SCHEMA).text(os.path.join(reports_root, LINES_DIR), lineSep="\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], REPORT_TEXT_SCHEMA)


def read_report_lines(spark: SparkSession, reports_root: str) -> DataFrame:
    """Written report lines: ``hour, line_no, line`` in file order.

    An hour's file is small and never split, so its lines arrive in order in
    one partition; a row id taken right at the scan keeps that order.
    """
    raw = read_report_text(spark, reports_root)
    numbered = raw.select("hour", F.col("value").alias("line"), F.monotonically_increasing_id().alias("_pos"))
    line_no = F.row_number().over(Window.partitionBy("hour").orderBy("_pos")).cast("int")
    return numbered.select("hour", line_no.alias("line_no"), "line")


@dataclass
class BackfillRun:
    """Outcome of one backfill run."""

    status: str
    requested: list[dt.datetime] = field(default_factory=list)
    processed: list[dt.datetime] = field(default_factory=list)
    skipped_missing: list[dt.datetime] = field(default_factory=list)
    message: str = ""


def _hours(start: dt.datetime, end: dt.datetime) -> list[dt.datetime]:
    """The hours from ``start`` to before ``end``; zone-free, so 24 to every day."""
    return [start + dt.timedelta(hours=n) for n in range(max(0, (end - start) // dt.timedelta(hours=1)))]


def completed_and_dumped(
    hours: Sequence[dt.datetime], progress: DataFrame, dump_files: DataFrame
) -> tuple[set[dt.datetime], set[dt.datetime]]:
    """The completed hours and those with a dump, within the span of ``hours``.

    Only hours reach the driver, bounded by the span's length, and no lookup needs a shuffle.
    """
    if not hours:
        return set(), set()
    in_span = F.col("hour_ts").between(F.lit(min(hours)), F.lit(max(hours)))
    listed = dump_files.where(F.col("size_bytes") > 0).select(H.dump_hour(F.col("file_name")).alias("hour_ts"))
    done, present = ({r["hour_ts"] for r in df.where(in_span).select("hour_ts").collect()} for df in (progress, listed))
    return done, present


def plan_hours(
    spark: SparkSession,
    start_text: str,
    end_text: str,
    progress: DataFrame,
    dump_files: DataFrame,
) -> tuple[list[dt.datetime], list[dt.datetime], list[dt.datetime]]:
    """Requested, pending-and-present, and pending-but-missing hours of a range."""
    request = spark.createDataFrame(
        [(0, start_text, end_text, None, None)],
        "request_id long, start_text string, end_text string, match_mode string, on_missing string",
    )
    parsed = R.parse_requests(request).select("start_ts", "end_ts", "valid").first()
    if not parsed["valid"]:
        raise R.InvalidRequestError(f"invalid hour range {start_text!r} to {end_text!r}")
    requested = _hours(parsed["start_ts"], parsed["end_ts"])
    done, present = completed_and_dumped(requested, progress, dump_files)
    pending = [h for h in requested if h not in done]
    return (
        requested,
        [h for h in pending if h in present],
        [h for h in pending if h not in present],
    )


def _missing_message(spark: SparkSession, missing: Sequence[dt.datetime], base_url: str) -> str:
    """Names the download address of every missing dump."""
    hours = spark.createDataFrame([(h,) for h in missing], "hour_ts timestamp_ntz")
    urls = hours.select(H.dump_url(F.col("hour_ts"), base_url).alias("url")).collect()
    return "missing dumps: " + ", ".join(r["url"] for r in urls)


def _dumps_of(read_lines: LineReader, hours: Sequence[dt.datetime]) -> DataFrame:
    return with_known_dump_hour(read_lines([f"pageviews-{h:%Y%m%d-%H}0000.gz" for h in hours]))


def _report_hours(
    read_lines: LineReader, hours: Sequence[dt.datetime], keys: DataFrame, match: str, reports_root: str
) -> None:
    """Write the reports of these hours in one plan; a malformed count fails it."""
    report = hourly.hourly_top_pages(_dumps_of(read_lines, hours), keys, match=match, on_malformed="fail")
    try:
        write_reports(report, reports_root, hours)
    except Exception as error:
        if MALFORMED_MARK in str(error):
            raise MalformedInputError(str(error).split("\n")[0]) from error
        raise


def run_backfill(
    spark: SparkSession,
    start_text: str,
    end_text: str,
    read_lines: LineReader,
    dump_files: DataFrame,
    keys: DataFrame,
    progress_path: str,
    reports_root: str,
    match: str = "exact",
    on_missing: str = "fail",
    run_id: int = 0,
    base_url: str = H.DEFAULT_BASE_URL,
) -> BackfillRun:
    """Report every pending hour of ``[start_text, end_text)`` and record it as completed.

    Raises ``InvalidRequestError``, ``MissingInputError`` (naming the download
    address of every missing dump) or ``MalformedInputError``; in each case
    nothing is written.
    """
    progress = read_progress(spark, progress_path)
    requested, present, missing = plan_hours(spark, start_text, end_text, progress, dump_files)
    if missing and on_missing != "skip":
        raise R.MissingInputError(_missing_message(spark, missing, base_url))
    if not present:
        return BackfillRun("ok", requested, [], missing)
    _report_hours(read_lines, present, keys, match, reports_root)
    record_completed(spark, progress_path, present, run_id)
    return BackfillRun("ok", requested, present, missing)


def run_queue(
    spark: SparkSession,
    requests: DataFrame,
    read_lines: LineReader,
    dump_files: DataFrame,
    keys: DataFrame,
    progress_path: str,
    reports_root: str,
    base_url: str = H.DEFAULT_BASE_URL,
) -> list[BackfillRun]:
    """Run every request in the order made, each seeing the hours completed before it.

    A request that would fail gets the name of its error as status and writes nothing.
    The dumps are read once to find malformed lines and once per match mode to report,
    however many requests there are.
    """
    queue = R.parse_requests(requests.orderBy("requested_at", "request_id")).collect()
    ranges = [_hours(r["start_ts"], r["end_ts"]) if r["valid"] else [] for r in queue]
    done, present = completed_and_dumped([h for hours in ranges for h in hours], read_progress(spark, progress_path), dump_files)

    runs = []
    for request, hours in zip(queue, ranges, strict=True):
        # An hour without a dump is never completed by an earlier request.
        missing = [h for h in hours if h not in done and h not in present]
        if not request["valid"]:
            runs.append(BackfillRun(R.InvalidRequestError.__name__, message=f"invalid hour range in request {request['request_id']}"))
        elif missing and request["missing"] != "skip":
            runs.append(BackfillRun(R.MissingInputError.__name__, message=_missing_message(spark, missing, base_url)))
        else:
            runs.append(BackfillRun("ok", hours, [], missing))

    wanted = sorted({h for run in runs for h in run.requested if h in present and h not in done})
    malformed = R.malformed_hours(annotate_lines(_dumps_of(read_lines, wanted))).collect() if wanted else []
    malformed = {r["hour_ts"] for r in malformed}
    for i, run in enumerate(runs):
        pending = [h for h in run.requested if h in present and h not in done]
        if faulty := [h for h in pending if h in malformed]:
            runs[i] = BackfillRun(MalformedInputError.__name__, message=f"malformed lines in the dumps of {', '.join(map(str, faulty))}")
        else:
            run.processed = pending
            done.update(pending)

    for match in sorted({r["match"] for r in queue}):
        finished = [(r["request_id"], run.processed) for r, run in zip(queue, runs, strict=True) if r["match"] == match and run.processed]
        if finished:
            _report_hours(read_lines, [h for _, hours in finished for h in hours], keys, match, reports_root)
        for request_id, hours in finished:
            record_completed(spark, progress_path, hours, request_id)
    return runs

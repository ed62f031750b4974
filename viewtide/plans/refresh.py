"""Comparing written reports, and redoing those that are out of date.

Reports are compared as their text lines hold them.  Text is written last, so an hour
whose writing was cut short differs from its new report and is redone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions import hours as H
from viewtide.operators.parse import annotate_lines, page_view_records
from viewtide.plans import backfill, hourly
from viewtide.session import saved
from viewtide.sources.dumps import with_known_dump_hour


def written_records(spark: SparkSession, reports_root: str, hours: Sequence[dt.datetime] | None = None) -> DataFrame:
    """The lines of written text reports, parsed; with ``hours``, of these hours only."""
    lines = backfill.read_report_text(spark, reports_root)
    if hours is not None:
        lines = lines.where(F.col("hour").isin([f"{h:%Y%m%d-%H}" for h in hours]))
    hour_ts = F.to_timestamp_ntz(F.col("hour"), F.lit("yyyyMMdd-HH"))
    named = lines.select(hour_ts.alias("hour_ts"), F.col("hour").alias("file_name"), F.col("value").alias("line"))
    return page_view_records(annotate_lines(named), "fail")


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Report rows that only one side holds: ``removed`` from ``old`` or ``added`` in ``new``.

    Ranks are not compared.  A page whose counts changed gives a row of each kind.
    """
    row = ["hour_ts", "domain", "page", "views", "response_size"]
    sides = old.select(*row, F.lit("removed").alias("change")).union(new.select(*row, F.lit("added")))
    single = sides.groupBy(*row).agg(F.min("change").alias("change"), F.max("change").alias("other"))
    return single.where(F.col("change") == F.col("other")).drop("other")


def refresh_stale_reports(
    spark: SparkSession,
    read_lines: backfill.LineReader,
    dump_files: DataFrame,
    keys: DataFrame,
    progress_path: str,
    reports_root: str,
    run_id: int = 0,
) -> list[dt.datetime]:
    """Redo the completed hours whose report is out of date, and return these hours.

    An hour is redone if its dump landed after the hour was last recorded, or if its
    written report differs from the one that today's dump and blacklist give.  Hours
    without a dump keep their report.  Malformed lines are left out.  Hours are recorded
    anew once their reports are written, so a second run finds nothing to do.
    """
    finished = backfill.read_progress(spark, progress_path).groupBy("hour_ts").agg(F.max("finished_at").alias("finished_at"))
    listed = dump_files.where("size_bytes > 0").groupBy(H.dump_hour(F.col("file_name")).alias("hour_ts"))
    known = finished.join(listed.agg(F.max("arrived_at").alias("arrived_at")), ["hour_ts"]).collect()
    if not known:
        return []
    hours = [r["hour_ts"] for r in known]
    dumps = with_known_dump_hour(read_lines([f"pageviews-{h:%Y%m%d-%H}0000.gz" for h in hours]))
    report = saved(hourly.hourly_top_pages(dumps, keys, on_malformed="drop"), "refreshed-reports")
    changes = report_changes(written_records(spark, reports_root, hours), report)
    changed = {r["hour_ts"] for r in changes.select("hour_ts").distinct().collect()}
    stale = [r for r in known if r["hour_ts"] in changed or r["arrived_at"] > r["finished_at"]]
    if stale:
        redone = sorted(r["hour_ts"] for r in stale)
        labels = [f"{h:%Y%m%d-%H}" for h in redone]
        backfill.write_reports(report.where(H.hour_label(F.col("hour_ts")).isin(labels)), reports_root, redone)
        backfill.record_completed(spark, progress_path, redone, run_id, not_before=max(r["arrived_at"] for r in stale))
        return redone
    return []

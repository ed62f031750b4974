"""Backfill and report-writing jobs.

Each job works in a fresh folder inside the shared checkpoint folder: the
progress table starts as a copy of ``completed_hours`` and reports land under
``reports/hour=yyyyMMdd-HH``.  Requests count in the order they were made, each
seeing the hours completed by the ones before it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.jobs.common import load_blacklist
from viewtide.operators.blacklist import distinct_blacklist
from viewtide.sources.dumps import (
    dump_names,
    hour_of_dump_name,
    with_dump_hour,
    with_dump_hour_joined,
)
from viewtide.plans import backfill as BF
from viewtide.plans import hourly
from viewtide.session import fresh_run_dir, materialize
from viewtide.sources import tables


@dataclass
class Workspace:
    progress_path: str
    reports_root: str


def new_workspace(spark: SparkSession, tables_dir: str, purpose: str) -> Workspace:
    """A fresh run folder whose progress table starts as ``completed_hours``."""
    root = fresh_run_dir(spark, purpose)
    space = Workspace(os.path.join(root, "completed"), os.path.join(root, "reports"))
    completed = tables.read_table(spark, tables_dir, tables.COMPLETED_HOURS)
    completed.select("hour_ts", "run_id", "finished_at").write.parquet(space.progress_path)
    return space


def run_requests(
    spark: SparkSession, tables_dir: str, space: Workspace, request_id: int | None = None
) -> list[BF.BackfillRun]:
    """Run one request, or every request in the order made; failed runs write nothing."""
    requests = tables.read_table(spark, tables_dir, tables.HOUR_REQUESTS)
    if request_id is not None:
        requests = requests.where(F.col("request_id") == request_id)
    reader = BF.table_line_reader(tables.read_table(spark, tables_dir, tables.DUMP_LINES))
    files = tables.read_table(spark, tables_dir, tables.DUMP_FILES)
    # Each match mode reads the blacklist entries; save them once.
    keys = materialize(distinct_blacklist(load_blacklist(spark, tables_dir)))
    return BF.run_queue(spark, requests, reader, files, keys, space.progress_path, space.reports_root)


def backfill_hour_range(
    spark: SparkSession, tables_dir: str, request_id: int | None = None
) -> DataFrame:
    """Run backfill requests and return the reports they wrote, read back.

    ``request_id`` picks one request; by default every request runs in the
    order made.  A failed request returns no rows and writes nothing.
    """
    space = new_workspace(spark, tables_dir, "backfill")
    run_requests(spark, tables_dir, space, request_id)
    return BF.read_report_rows(spark, space.reports_root)


def merge_completed_hours(
    spark: SparkSession, tables_dir: str, request_id: int | None = None
) -> DataFrame:
    """The progress table after the backfill: one row per hour, flagged if newly completed."""
    space = new_workspace(spark, tables_dir, "merge")
    run_requests(spark, tables_dir, space, request_id)
    before = BF.completed_hours(tables.read_table(spark, tables_dir, tables.COMPLETED_HOURS))
    after = BF.completed_hours(BF.read_progress(spark, space.progress_path))
    known = before.withColumn("known", F.lit(True))
    return after.join(known, ["hour_ts"], "left").select(
        "hour_ts", F.col("known").isNull().alias("newly_completed")
    )


def write_hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lenient hourly report of every dumped hour and record the hours.

    Returns the written lines read back as ``hour, line_no, line``.
    """
    space = new_workspace(spark, tables_dir, "report")
    lines = tables.read_table(spark, tables_dir, tables.DUMP_LINES)
    names = dump_names(lines)
    dumps = with_dump_hour(lines, names) if names is not None else with_dump_hour_joined(lines)
    report = hourly.hourly_top_pages(dumps, load_blacklist(spark, tables_dir), on_malformed="drop")
    # Every dump file with lines is an hour written, even if its report is empty.
    written = [hour_of_dump_name(n) for n in names] if names is not None else [
        r["hour_ts"] for r in dumps.select("hour_ts").distinct().collect()
    ]
    BF.write_reports(report, space.reports_root, written)
    BF.record_completed(spark, space.progress_path, written, run_id=0)
    return BF.read_report_lines(spark, space.reports_root)

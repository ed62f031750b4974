"""Jobs that compare written reports before and after a change."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.jobs.common import HOURLY_REPORT_SQL_CTES, RECORDS_SQL_CTES, load_annotated, load_blacklist
from viewtide.operators.blacklist import exclude_blacklisted_pages
from viewtide.operators.parse import page_view_records
from viewtide.operators.ranking import sum_page_totals
from viewtide.operators.sizing import broadcast_if_small
from viewtide.plans import backfill, hourly, refresh
from viewtide.session import fresh_run_dir, saved
from viewtide.sources import tables


def hourly_report_diff(
    spark: SparkSession, tables_dir: str, old_reports: str | None = None, new_reports: str | None = None
) -> DataFrame:
    """Report rows that differ between two report folders, to decide which hours to rerun.

    By default the folders are written first, for all dumped hours: the old one with the
    blacklist before its last edit, the new one with the blacklist as it is.
    """
    if old_reports is None or new_reports is None:
        root = fresh_run_dir(spark, "report-diff")
        totals = saved(sum_page_totals(page_view_records(load_annotated(spark, tables_dir))), "page-hour-totals")

        def written(name: str, blacklist: str) -> str:
            path = os.path.join(root, name)
            kept = exclude_blacklisted_pages(totals, load_blacklist(spark, tables_dir, blacklist))
            backfill.write_reports(hourly.report_from_totals(kept), path)
            return path

        old_reports = old_reports or written("old", tables.FORMER_BLACKLIST_LINES)
        new_reports = new_reports or written("new", tables.BLACKLIST_LINES)
    changes = refresh.report_changes(
        refresh.written_records(spark, old_reports), refresh.written_records(spark, new_reports)
    )
    done = backfill.completed_hours(tables.read_table(spark, tables_dir, tables.COMPLETED_HOURS))
    done = broadcast_if_small(done.withColumn("completed", F.lit(True)))
    return changes.join(done, ["hour_ts"], "left").select(
        "hour_ts", "domain", "page", "change", "views", "response_size",
        F.coalesce("completed", F.lit(False)).alias("completed"),
    )


HOURLY_REPORT_DIFF_SQL = "WITH" + RECORDS_SQL_CTES + "," + HOURLY_REPORT_SQL_CTES + """,
former AS (
  SELECT DISTINCT coalesce(string_split(line, ' ')[1], '') AS domain,
         coalesce(string_split(line, ' ')[2], '') AS page
  FROM former_blacklist_lines
),
former_totals AS (
  SELECT hour_ts, domain, page,
         CAST(sum(views) AS BIGINT) AS views, CAST(sum(response_size) AS BIGINT) AS response_size
  FROM records r
  WHERE NOT EXISTS (SELECT 1 FROM former f WHERE f.domain = r.domain AND f.page = r.page)
  GROUP BY hour_ts, domain, page
),
former_report AS (
  SELECT * FROM former_totals WHERE TRUE
  QUALIFY row_number() OVER (PARTITION BY hour_ts, domain ORDER BY views DESC, page) <= 25
),
old_rows AS (SELECT * FROM former_report WHERE domain <> '' OR page <> ''),
new_rows AS (SELECT hour_ts, domain, page, views, response_size FROM report),
changes AS (
  SELECT *, 'removed' AS change FROM (SELECT * FROM old_rows EXCEPT SELECT * FROM new_rows)
  UNION ALL
  SELECT *, 'added' AS change FROM (SELECT * FROM new_rows EXCEPT SELECT * FROM old_rows)
)
SELECT hour_ts, domain, page, change, views, response_size,
       EXISTS (SELECT 1 FROM completed_hours d WHERE d.hour_ts = c.hour_ts) AS completed
FROM changes c"""

"""Hourly top-pages report jobs: strict, lenient and whole-domain blacklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtide.jobs.common import (
    HOURLY_REPORT_SQL_CTES,
    RECORDS_SQL_CTES,
    load_blacklist,
    load_dumps,
)
from viewtide.operators.parse import MALFORMED_MARK
from viewtide.plans import hourly
from viewtide.session import materialize


def hourly_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict hourly report: top 25 pages per domain and hour, exact blacklist.

    The run is a job: it computes the report with every count checked (a
    malformed line, even a blacklisted one, aborts it) and saves the result in
    the shared checkpoint folder.  A failed run returns no rows.  Checking
    inside the job itself reads the dumps once.
    """
    report = hourly.hourly_top_pages(
        load_dumps(spark, tables_dir), load_blacklist(spark, tables_dir), on_malformed="fail"
    )
    try:
        return materialize(report)
    except Exception as error:
        if MALFORMED_MARK not in str(error):
            raise
        return spark.createDataFrame([], report.schema)


def hourly_top_pages_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly report with malformed lines dropped, exact blacklist."""
    return hourly.hourly_top_pages(
        load_dumps(spark, tables_dir), load_blacklist(spark, tables_dir), on_malformed="drop"
    )


def hourly_top_pages_domain_wildcard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly report where an entry with an empty page removes its whole domain."""
    return hourly.hourly_top_pages(
        load_dumps(spark, tables_dir),
        load_blacklist(spark, tables_dir),
        match="domain",
        on_malformed="drop",
    )


HOURLY_TOP_PAGES_LENIENT_SQL = (
    "WITH" + RECORDS_SQL_CTES + "," + HOURLY_REPORT_SQL_CTES + "SELECT * FROM report"
)


HOURLY_TOP_PAGES_SQL = (
    "WITH"
    + RECORDS_SQL_CTES
    + ","
    + HOURLY_REPORT_SQL_CTES
    + "SELECT * FROM report WHERE NOT EXISTS "
    + "(SELECT 1 FROM annotated WHERE NOT (views_ok AND size_ok))"
)


HOURLY_TOP_PAGES_DOMAIN_WILDCARD_SQL = (
    "WITH"
    + RECORDS_SQL_CTES
    + r""",
kept_wildcard AS (
  SELECT * FROM kept k
  WHERE NOT EXISTS (SELECT 1 FROM bl WHERE bl.page = '' AND bl.domain = k.domain)
),"""
    + HOURLY_REPORT_SQL_CTES.replace("FROM kept GROUP BY", "FROM kept_wildcard GROUP BY")
    + "SELECT * FROM report"
)

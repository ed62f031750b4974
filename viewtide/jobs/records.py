"""Line-level jobs: scanning, parsing, validating, excluding and ranking steps.

Each job exposes one step of the hourly report on the whole dump table, so
the step can be inspected or reused on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.lines import format_line
from viewtide.functions.lines import page_key_name as key_name
from viewtide.jobs.common import (
    HOURLY_REPORT_SQL_CTES,
    RECORDS_SQL_CTES,
    load_annotated,
    load_blacklist,
    load_dumps,
)
from viewtide.operators import blacklist as bl
from viewtide.operators import parse, ranking
from viewtide.plans import hourly
from viewtide.session import fresh_run_dir
from viewtide.sources import tables
from viewtide.sources.blacklist import blacklist_keys


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.page_view_records(load_annotated(spark, tables_dir), on_malformed="drop")


def scan_hourly_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every hourly dump file with the hour from its name."""
    return load_dumps(spark, tables_dir).select("hour_ts", "file_name", "line")


def scan_blacklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``(domain, page)`` row per blacklist line, from its first two fields."""
    return blacklist_keys(tables.read_table(spark, tables_dir, tables.BLACKLIST_LINES))


def parse_pageviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed page-view records of all well-formed dump lines, repeats kept."""
    return _records(spark, tables_dir)


def validate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines whose views or response size is not a 64-bit integer."""
    return parse.malformed_lines(load_annotated(spark, tables_dir))


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write malformed lines with the field at fault to their own table; return it.

    A lenient run drops these lines; the quarantine table keeps them so the
    run can report what it left out.
    """
    out = fresh_run_dir(spark, "quarantine")
    parse.quarantine(load_annotated(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def project_page_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``(domain, page)`` key of every well-formed line."""
    return parse.project_page_key(_records(spark, tables_dir))


def drop_empty_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed records except those with both domain and page empty."""
    return parse.drop_empty_keys(_records(spark, tables_dir))


def exclude_blacklisted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed records whose exact key is not blacklisted."""
    return bl.exclude_blacklisted_pages(_records(spark, tables_dir), load_blacklist(spark, tables_dir))


def exclude_blacklisted_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed records left after exact and whole-domain blacklist entries."""
    return bl.exclude_blacklisted_domains(
        _records(spark, tables_dir), load_blacklist(spark, tables_dir)
    )


def distinct_blacklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct blacklist entries."""
    return bl.distinct_blacklist(load_blacklist(spark, tables_dir))


def sum_page_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, response size and line count per page key and hour, no blacklist."""
    return ranking.sum_page_totals(_records(spark, tables_dir), with_lines=True)


def top_pages_per_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 25 pages per domain and hour without blacklist or empty-key removal."""
    totals = ranking.sum_page_totals(_records(spark, tables_dir))
    return ranking.top_pages_per_domain(totals).select(*hourly.REPORT_COLUMNS)


def _lenient_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly.hourly_top_pages(
        load_dumps(spark, tables_dir), load_blacklist(spark, tables_dir), on_malformed="drop"
    )


def order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly report rows numbered in report order: domain ascending, then rank."""
    ordered = ranking.order_report(_lenient_report(spark, tables_dir))
    return ordered.select("hour_ts", "line_no", "domain", "page", "views", "response_size")


def page_key_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct page key with its concatenated name (which is not unique)."""
    keys = parse.project_page_key(_records(spark, tables_dir)).distinct()
    return keys.withColumn("name", key_name(F.col("domain"), F.col("page")))


def format_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly report rows rendered as ``domain page views response_size`` lines."""
    report = _lenient_report(spark, tables_dir)
    return report.select(
        "hour_ts",
        "domain",
        "page",
        format_line(F.col("domain"), F.col("page"), F.col("views"), F.col("response_size")).alias(
            "line"
        ),
    )


_WITH = "WITH" + RECORDS_SQL_CTES

SCAN_HOURLY_DUMPS_SQL = _WITH + "SELECT hour_ts, file_name, line FROM dumps WHERE hour_ts IS NOT NULL"
SCAN_BLACKLIST_SQL = _WITH + "SELECT domain, page FROM bl_all"
PARSE_PAGEVIEWS_SQL = _WITH + "SELECT hour_ts, domain, page, views, response_size FROM records"
VALIDATE_COUNTS_SQL = (
    _WITH + "SELECT hour_ts, file_name, line FROM annotated WHERE NOT (views_ok AND size_ok)"
)
QUARANTINE_MALFORMED_LINES_SQL = _WITH + """
SELECT file_name, hour_ts, line,
       CASE WHEN NOT views_ok AND NOT size_ok THEN 'both'
            WHEN NOT views_ok THEN 'views' ELSE 'response_size' END AS bad_field
FROM annotated WHERE NOT (views_ok AND size_ok)"""
PROJECT_PAGE_KEY_SQL = _WITH + "SELECT domain, page FROM records"
DROP_EMPTY_KEYS_SQL = _WITH + """
SELECT hour_ts, domain, page, views, response_size FROM records
WHERE domain <> '' OR page <> ''"""
EXCLUDE_BLACKLISTED_PAGES_SQL = (
    _WITH + "SELECT hour_ts, domain, page, views, response_size FROM kept"
)
EXCLUDE_BLACKLISTED_DOMAINS_SQL = _WITH + """
SELECT hour_ts, domain, page, views, response_size FROM kept k
WHERE NOT EXISTS (SELECT 1 FROM bl WHERE bl.page = '' AND bl.domain = k.domain)"""
DISTINCT_BLACKLIST_SQL = _WITH + "SELECT domain, page FROM bl"
SUM_PAGE_TOTALS_SQL = _WITH + """
SELECT hour_ts, domain, page, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(response_size) AS BIGINT) AS response_size, count(*) AS lines
FROM records GROUP BY hour_ts, domain, page"""
TOP_PAGES_PER_DOMAIN_SQL = _WITH + """,
all_totals AS (
  SELECT hour_ts, domain, page, CAST(sum(views) AS BIGINT) AS views,
         CAST(sum(response_size) AS BIGINT) AS response_size
  FROM records GROUP BY hour_ts, domain, page
),
all_ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY hour_ts, domain ORDER BY views DESC, page)
                 AS INTEGER) AS rank
  FROM all_totals
)
SELECT * FROM all_ranked WHERE rank <= 25"""
_REPORT = _WITH + "," + HOURLY_REPORT_SQL_CTES
ORDER_REPORT_SQL = _REPORT + """
SELECT hour_ts,
       CAST(row_number() OVER (PARTITION BY hour_ts ORDER BY domain, rank) AS INTEGER) AS line_no,
       domain, page, views, response_size
FROM report"""
PAGE_KEY_NAME_SQL = _WITH + "SELECT DISTINCT domain, page, domain || page AS name FROM records"
FORMAT_REPORT_LINES_SQL = _REPORT + """
SELECT hour_ts, domain, page,
       domain || ' ' || page || ' ' || CAST(views AS VARCHAR) || ' ' || CAST(response_size AS VARCHAR)
         AS line
FROM report"""

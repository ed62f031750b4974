"""Shared pieces of the jobs: table loaders and DuckDB SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtide.operators.parse import annotate_lines
from viewtide.sources import tables
from viewtide.sources.blacklist import blacklist_keys
from viewtide.sources.dumps import load_hourly_dumps, read_dump_table


def load_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of hourly dump files with their hour: ``hour_ts, file_name, line``."""
    return load_hourly_dumps(read_dump_table(spark, tables.table_path(tables_dir, tables.DUMP_LINES)))


def load_annotated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines parsed, with count validity flags."""
    return annotate_lines(load_dumps(spark, tables_dir))


def load_blacklist(spark: SparkSession, tables_dir: str, table: str = tables.BLACKLIST_LINES) -> DataFrame:
    """Blacklist ``(domain, page)`` entries, one per line."""
    return blacklist_keys(tables.read_table(spark, tables_dir, table))


# DuckDB SQL (over the workspace tables as views) used to test the
# plans.  The fragments are WITH-clause members shared by many queries.

# dumps: lines of hourly dump files with their hour.  annotated: parsed fields
# and count validity.  records: valid lines as typed rows.  bl: distinct entries.
RECORDS_SQL_CTES = r"""
dumps AS (
  SELECT file_name, line,
         try_strptime(regexp_extract(file_name, '^pageviews-([0-9]{8}-[0-9]{2})0000\.gz$', 1),
                      '%Y%m%d-%H') AS hour_ts
  FROM dump_lines
  WHERE regexp_matches(file_name, '^pageviews-[0-9]{8}-[0-9]{2}0000\.gz$')
),
split_lines AS (
  SELECT hour_ts, file_name, line, string_split(line, ' ') AS f
  FROM dumps WHERE hour_ts IS NOT NULL
),
annotated AS (
  SELECT hour_ts, file_name, line,
         coalesce(f[1], '') AS domain, coalesce(f[2], '') AS page,
         coalesce(nullif(f[3], ''), '0') AS v_raw, coalesce(nullif(f[4], ''), '0') AS s_raw,
         regexp_full_match(coalesce(nullif(f[3], ''), '0'), '[+-]?[0-9]+')
           AND TRY_CAST(coalesce(nullif(f[3], ''), '0') AS BIGINT) IS NOT NULL AS views_ok,
         regexp_full_match(coalesce(nullif(f[4], ''), '0'), '[+-]?[0-9]+')
           AND TRY_CAST(coalesce(nullif(f[4], ''), '0') AS BIGINT) IS NOT NULL AS size_ok
  FROM split_lines
),
records AS (
  SELECT hour_ts, file_name, line, domain, page,
         TRY_CAST(v_raw AS BIGINT) AS views, TRY_CAST(s_raw AS BIGINT) AS response_size
  FROM annotated WHERE views_ok AND size_ok
),
bl_all AS (
  SELECT coalesce(string_split(line, ' ')[1], '') AS domain,
         coalesce(string_split(line, ' ')[2], '') AS page
  FROM blacklist_lines
),
bl AS (SELECT DISTINCT domain, page FROM bl_all),
kept AS (
  SELECT * FROM records r
  WHERE NOT EXISTS (SELECT 1 FROM bl WHERE bl.domain = r.domain AND bl.page = r.page)
)
"""

# totals and the ranked top 25 of kept records per hour and domain.
HOURLY_REPORT_SQL_CTES = r"""
totals AS (
  SELECT hour_ts, domain, page,
         CAST(sum(views) AS BIGINT) AS views, CAST(sum(response_size) AS BIGINT) AS response_size
  FROM kept GROUP BY hour_ts, domain, page
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY hour_ts, domain ORDER BY views DESC, page)
                 AS INTEGER) AS rank
  FROM totals
),
report AS (
  SELECT hour_ts, domain, page, views, response_size, rank FROM ranked
  WHERE rank <= 25 AND (domain <> '' OR page <> '')
)
"""

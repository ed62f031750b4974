"""Analysis jobs over kept page views: totals, rankings over other periods,
trends, distributions, data-quality profiles and blacklist impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtide.jobs.common import (
    HOURLY_REPORT_SQL_CTES,
    RECORDS_SQL_CTES,
    load_annotated,
    load_blacklist,
    load_dumps,
)
from viewtide.operators import parse
from viewtide.plans import analytics as A
from viewtide.plans import blacklist_impact as B
from viewtide.plans import archive, hourly, profiles, titles
from viewtide.session import fresh_run_dir, materialize


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly.kept_records(load_dumps(spark, tables_dir), load_blacklist(spark, tables_dir))


def _valid(spark: SparkSession, tables_dir: str, keep=None) -> DataFrame:
    return parse.page_view_records(load_annotated(spark, tables_dir), "drop", keep)


def _report(kept: DataFrame) -> DataFrame:
    return hourly.top_pages_report(kept)


def dump_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file: lines by kind, distinct keys and sums, to vet an hour's input."""
    return A.file_profile(load_annotated(spark, tables_dir))


def domain_hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain and hour after the blacklist: pages, lines, views, bytes."""
    return A.domain_hourly_totals(_kept(spark, tables_dir))


def domain_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain and calendar day after the blacklist: hours, pages, views, bytes."""
    return A.domain_daily_totals(_kept(spark, tables_dir))


def daily_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 25 pages of each domain per calendar day."""
    return A.daily_top_pages(_kept(spark, tables_dir))


def range_top_pages(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Top 25 pages of each domain over ``start <= hour < end`` (default: all hours)."""
    return A.range_top_pages(_kept(spark, tables_dir), start, end)


def top_domains_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most viewed domains of each hour."""
    return A.top_domains_per_hour(_kept(spark, tables_dir))


def page_lifetime_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page key: first and last hour seen, hours present, total views and bytes."""
    return A.page_lifetime_stats(_kept(spark, tables_dir)).select(
        "domain", "page", "first_hour", "last_hour", "hours", "views", "response_size"
    )


def trending_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain and hour, the ten pages whose views rose most since the hour before."""
    return A.trending_pages(_kept(spark, tables_dir))


def top_page_entrants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages entering or leaving a domain's hourly top 25."""
    return A.top_page_entrants(_kept(spark, tables_dir))


def top_slot_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours each page spent in its domain's hourly top 25, and its best rank."""
    return A.top_slot_persistence(_report(_kept(spark, tables_dir)))


def daily_top_page_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain and day, distinct pages that held an hourly top-25 place."""
    return A.daily_top_page_churn(_kept(spark, tables_dir))


def top25_view_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each domain's hourly views held by its reported top pages."""
    return A.top25_view_share(_kept(spark, tables_dir))


def single_view_page_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each domain's pages in an hour with exactly one view."""
    return A.single_view_page_share(_kept(spark, tables_dir))


def views_log_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly page totals per domain in powers-of-two buckets."""
    return A.views_log_histogram(_kept(spark, tables_dir))


def views_quantiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median, p90, p99 and maximum of hourly page totals per domain."""
    return A.views_quantiles_exact(_kept(spark, tables_dir)).select(
        "domain", "n", "p50", "p90", "p99", "max_views"
    )


def approx_views_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of hourly page totals per domain."""
    return A.approx_views_quantiles(_kept(spark, tables_dir))


def approx_distinct_pages_per_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct pages per domain and hour."""
    return A.approx_distinct_pages(_kept(spark, tables_dir))


def approx_heavy_hitter_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages holding at least one percent of their domain's views over all dumps."""
    return A.heavy_hitter_pages(_kept(spark, tables_dir))


def ties_at_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain-hours where tied pages straddle the 25th place."""
    return A.ties_at_cut(_kept(spark, tables_dir))


def bytes_per_view_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average response bytes per view per domain, over lines that report a size."""
    return A.bytes_per_view_by_domain(_kept(spark, tables_dir))


def repeated_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys on several lines of one hour's dump, with how many line texts differ."""
    return A.repeated_key_rows(_valid(spark, tables_dir, keep=["line"]))


def sliding_window_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 25 pages per domain over sliding three-hour windows."""
    return A.sliding_window_top_pages(_kept(spark, tables_dir))


def domain_hourly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-over-hour change of each domain's kept views."""
    return A.domain_hourly_change(_kept(spark, tables_dir))


def new_pages_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain and hour, kept pages and those seen for the first time."""
    return A.new_pages_per_hour(_kept(spark, tables_dir))


def blacklist_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct blacklist entry: lines, views and hours it removes."""
    return B.blacklist_hit_counts(_valid(spark, tables_dir), load_blacklist(spark, tables_dir))


def wildcard_exclusion_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What whole-domain entries remove beyond exact matching, per domain and hour."""
    return B.wildcard_exclusion_impact(_valid(spark, tables_dir), load_blacklist(spark, tables_dir))


def blacklisted_view_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each domain's hourly views removed by the exact blacklist."""
    return B.blacklisted_view_share(_valid(spark, tables_dir), load_blacklist(spark, tables_dir))


def page_key_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys whose concatenated names clash."""
    return B.page_key_name_collisions(_valid(spark, tables_dir), load_blacklist(spark, tables_dir))


def blacklist_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported pages whose title is blacklisted for other domains only, to complete the blacklist."""
    keys = load_blacklist(spark, tables_dir)
    return B.blacklist_gaps(hourly.hourly_top_pages(load_dumps(spark, tables_dir), keys, on_malformed="drop"), keys)


def merge_title_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total views per article over all spellings of its title."""
    return titles.merge_title_spellings(_valid(spark, tables_dir))


def mobile_share_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Desktop and mobile views of each page; a lopsided share betrays automated traffic."""
    return titles.mobile_share_by_page(_valid(spark, tables_dir))


def daily_view_archive(spark: SparkSession, tables_dir: str, archive_path: str | None = None) -> DataFrame:
    """Write all dumped days to an archive, by default a new one, and read it back."""
    path = archive_path or fresh_run_dir(spark, "view-archive")
    archive.write_archive(archive.pack_days(_valid(spark, tables_dir)), path)
    return archive.read_archive(spark, path)


_WITH = "WITH" + RECORDS_SQL_CTES
_TOTALS = _WITH + """,
page_totals AS (
  SELECT hour_ts, domain, page, CAST(sum(views) AS BIGINT) AS views,
         CAST(sum(response_size) AS BIGINT) AS response_size, count(*) AS lines
  FROM kept GROUP BY hour_ts, domain, page
)
"""
_REPORT = _WITH + "," + HOURLY_REPORT_SQL_CTES

DUMP_FILE_PROFILE_SQL = _WITH + """
SELECT file_name, hour_ts, count(*) AS lines,
       count(*) FILTER (WHERE views_ok AND size_ok AND domain = '' AND page = '') AS empty_key_lines,
       count(*) FILTER (WHERE NOT (views_ok AND size_ok)) AS malformed_lines,
       count(DISTINCT CASE WHEN views_ok AND size_ok THEN [domain, page] END) AS keys,
       CAST(coalesce(sum(TRY_CAST(v_raw AS BIGINT)) FILTER (WHERE views_ok AND size_ok), 0) AS BIGINT)
         AS views,
       CAST(coalesce(sum(TRY_CAST(s_raw AS BIGINT)) FILTER (WHERE views_ok AND size_ok), 0) AS BIGINT)
         AS response_size
FROM annotated GROUP BY file_name, hour_ts"""
DOMAIN_HOURLY_TOTALS_SQL = _TOTALS + """
SELECT hour_ts, domain, count(*) AS pages, CAST(sum(lines) AS BIGINT) AS lines,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(response_size) AS BIGINT) AS response_size
FROM page_totals GROUP BY hour_ts, domain"""
DOMAIN_DAILY_TOTALS_SQL = _WITH + """
SELECT CAST(hour_ts AS DATE) AS day, domain, CAST(count(DISTINCT hour_ts) AS INTEGER) AS hours,
       count(DISTINCT page) AS pages, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(response_size) AS BIGINT) AS response_size
FROM kept GROUP BY 1, 2"""
DAILY_TOP_PAGES_SQL = _WITH + """,
d AS (
  SELECT CAST(hour_ts AS DATE) AS day, domain, page, CAST(sum(views) AS BIGINT) AS views,
         CAST(sum(response_size) AS BIGINT) AS response_size
  FROM kept GROUP BY 1, 2, 3
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day, domain ORDER BY views DESC, page) AS INTEGER)
              AS rank FROM d)
SELECT * FROM r WHERE rank <= 25 AND (domain <> '' OR page <> '')"""
RANGE_TOP_PAGES_SQL = _WITH + """,
d AS (
  SELECT domain, page, CAST(sum(views) AS BIGINT) AS views,
         CAST(sum(response_size) AS BIGINT) AS response_size
  FROM kept GROUP BY 1, 2
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY domain ORDER BY views DESC, page) AS INTEGER)
              AS rank FROM d)
SELECT * FROM r WHERE rank <= 25 AND (domain <> '' OR page <> '')"""
TOP_DOMAINS_PER_HOUR_SQL = _WITH + """,
d AS (
  SELECT hour_ts, domain, CAST(sum(views) AS BIGINT) AS views,
         CAST(sum(response_size) AS BIGINT) AS response_size
  FROM kept GROUP BY 1, 2
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY hour_ts ORDER BY views DESC, domain) AS INTEGER)
              AS rank FROM d)
SELECT * FROM r WHERE rank <= 10"""
PAGE_LIFETIME_STATS_SQL = _WITH + """
SELECT domain, page, min(hour_ts) AS first_hour, max(hour_ts) AS last_hour,
       CAST(count(DISTINCT hour_ts) AS INTEGER) AS hours, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(response_size) AS BIGINT) AS response_size
FROM kept GROUP BY domain, page"""
_QUALIFYING = """
active AS (SELECT DISTINCT hour_ts FROM kept),
qualifying AS (
  SELECT hour_ts FROM active WHERE hour_ts - INTERVAL 1 HOUR IN (SELECT hour_ts FROM active)
)"""
TRENDING_PAGES_SQL = _TOTALS + "," + _QUALIFYING + """,
g AS (
  SELECT c.hour_ts, c.domain, c.page, c.views, coalesce(p.views, 0) AS prev_views,
         c.views - coalesce(p.views, 0) AS growth
  FROM page_totals c
  LEFT JOIN page_totals p
    ON p.hour_ts = c.hour_ts - INTERVAL 1 HOUR AND p.domain = c.domain AND p.page = c.page
  WHERE c.hour_ts IN (SELECT hour_ts FROM qualifying)
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY hour_ts, domain ORDER BY growth DESC, page)
                     AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= 10"""
TOP_PAGE_ENTRANTS_SQL = _REPORT + "," + _QUALIFYING + """
SELECT q.hour_ts, n.domain, n.page, 'entered' AS change, n.rank
FROM qualifying q JOIN report n ON n.hour_ts = q.hour_ts
WHERE NOT EXISTS (SELECT 1 FROM report b WHERE b.hour_ts = q.hour_ts - INTERVAL 1 HOUR
                  AND b.domain = n.domain AND b.page = n.page)
UNION ALL
SELECT q.hour_ts, b.domain, b.page, 'left' AS change, b.rank
FROM qualifying q JOIN report b ON b.hour_ts = q.hour_ts - INTERVAL 1 HOUR
WHERE NOT EXISTS (SELECT 1 FROM report n WHERE n.hour_ts = q.hour_ts
                  AND n.domain = b.domain AND n.page = b.page)"""
TOP_SLOT_PERSISTENCE_SQL = _REPORT + """
SELECT domain, page, CAST(count(*) AS INTEGER) AS hours_in_top, CAST(min(rank) AS INTEGER) AS best_rank,
       min(hour_ts) AS first_hour, CAST(sum(views) AS BIGINT) AS views
FROM report GROUP BY domain, page"""
DAILY_TOP_PAGE_CHURN_SQL = _REPORT + """
SELECT CAST(hour_ts AS DATE) AS day, domain, CAST(count(DISTINCT hour_ts) AS INTEGER) AS hours,
       count(DISTINCT page) AS top_pages
FROM report GROUP BY 1, 2"""
TOP25_VIEW_SHARE_SQL = _REPORT + """,
t AS (SELECT hour_ts, domain, count(DISTINCT page) AS pages, CAST(sum(views) AS BIGINT) AS total_views
      FROM kept GROUP BY 1, 2),
tp AS (SELECT hour_ts, domain, CAST(sum(views) AS BIGINT) AS top_views FROM report GROUP BY 1, 2)
SELECT t.hour_ts, t.domain, t.pages, CAST(coalesce(tp.top_views, 0) AS BIGINT) AS top_views,
       t.total_views,
       CASE WHEN t.total_views <> 0 THEN coalesce(tp.top_views, 0) / t.total_views END AS share
FROM t LEFT JOIN tp ON tp.hour_ts = t.hour_ts AND tp.domain = t.domain"""
SINGLE_VIEW_PAGE_SHARE_SQL = _TOTALS + """
SELECT hour_ts, domain, count(*) AS pages, count(*) FILTER (WHERE views = 1) AS single_view_pages,
       (count(*) FILTER (WHERE views = 1)) / count(*) AS share
FROM page_totals GROUP BY hour_ts, domain"""
VIEWS_LOG_HISTOGRAM_SQL = _TOTALS + """
SELECT domain, CAST(CASE WHEN views >= 1 THEN bit_length(bin(views)) / 8 - 1 ELSE -1 END AS INTEGER)
         AS bucket,
       count(*) AS pages, CAST(sum(views) AS BIGINT) AS views
FROM page_totals GROUP BY 1, 2"""
VIEWS_QUANTILES_EXACT_SQL = _TOTALS + """,
o AS (
  SELECT domain, views, row_number() OVER (PARTITION BY domain ORDER BY views) AS pos,
         count(*) OVER (PARTITION BY domain) AS n
  FROM page_totals
)
SELECT domain, CAST(max(n) AS BIGINT) AS n,
       min(views) FILTER (WHERE pos * 100 >= n * 50) AS p50,
       min(views) FILTER (WHERE pos * 100 >= n * 90) AS p90,
       min(views) FILTER (WHERE pos * 100 >= n * 99) AS p99,
       max(views) AS max_views
FROM o GROUP BY domain"""
TIES_AT_CUT_SQL = _TOTALS + """,
r AS (SELECT *, row_number() OVER (PARTITION BY hour_ts, domain ORDER BY views DESC, page) AS rk
      FROM page_totals),
cut AS (
  SELECT hour_ts, domain, max(views) FILTER (WHERE rk = 25) AS a, max(views) FILTER (WHERE rk = 26) AS b
  FROM r GROUP BY 1, 2
)
SELECT c.hour_ts, c.domain, c.a AS tied_views, count(*) AS tied_pages,
       count(*) FILTER (WHERE r.rk <= 25) AS kept
FROM cut c JOIN r ON r.hour_ts = c.hour_ts AND r.domain = c.domain AND r.views = c.a
WHERE c.a = c.b GROUP BY 1, 2, 3"""
BYTES_PER_VIEW_BY_DOMAIN_SQL = _WITH + """
SELECT domain, count(*) AS lines, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(response_size) AS BIGINT) AS response_size,
       sum(response_size) / sum(views) AS bytes_per_view
FROM kept WHERE response_size > 0 AND views > 0 GROUP BY domain"""
REPEATED_KEY_ROWS_SQL = _WITH + """
SELECT hour_ts, domain, page, count(*) AS lines, count(DISTINCT line) AS distinct_lines,
       CAST(sum(views) AS BIGINT) AS views
FROM records GROUP BY 1, 2, 3 HAVING count(*) > 1"""
SLIDING_WINDOW_TOP_PAGES_SQL = _TOTALS + """,
w AS (
  SELECT hour_ts - o * INTERVAL 1 HOUR AS window_start, domain, page, views, response_size
  FROM page_totals, (SELECT unnest([0, 1, 2]) AS o) offs
),
s AS (
  SELECT window_start, window_start + INTERVAL 3 HOUR AS window_end, domain, page,
         CAST(sum(views) AS BIGINT) AS views, CAST(sum(response_size) AS BIGINT) AS response_size
  FROM w GROUP BY 1, 2, 3, 4
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start, domain ORDER BY views DESC, page)
                     AS INTEGER) AS rank FROM s)
SELECT * FROM r WHERE rank <= 25 AND (domain <> '' OR page <> '')"""
DOMAIN_HOURLY_CHANGE_SQL = _WITH + "," + _QUALIFYING + """,
d AS (SELECT hour_ts, domain, CAST(sum(views) AS BIGINT) AS views FROM kept GROUP BY 1, 2),
pairs AS (
  SELECT q.hour_ts, x.domain FROM qualifying q JOIN d x ON x.hour_ts = q.hour_ts
  UNION
  SELECT q.hour_ts, x.domain FROM qualifying q JOIN d x ON x.hour_ts = q.hour_ts - INTERVAL 1 HOUR
)
SELECT p.hour_ts, p.domain, coalesce(c.views, 0) AS views, coalesce(b.views, 0) AS prev_views,
       coalesce(c.views, 0) - coalesce(b.views, 0) AS change,
       CASE WHEN coalesce(b.views, 0) <> 0 THEN coalesce(c.views, 0) / b.views END AS ratio
FROM pairs p
LEFT JOIN d c ON c.hour_ts = p.hour_ts AND c.domain = p.domain
LEFT JOIN d b ON b.hour_ts = p.hour_ts - INTERVAL 1 HOUR AND b.domain = p.domain"""
NEW_PAGES_PER_HOUR_SQL = _WITH + """,
f AS (SELECT domain, page, min(hour_ts) AS first_hour FROM kept GROUP BY 1, 2),
p AS (SELECT DISTINCT hour_ts, domain, page FROM kept)
SELECT p.hour_ts, p.domain, count(*) AS pages, count(*) FILTER (WHERE f.first_hour = p.hour_ts) AS new_pages
FROM p JOIN f ON f.domain = p.domain AND f.page = p.page GROUP BY 1, 2"""
BLACKLIST_HIT_COUNTS_SQL = _WITH + """
SELECT b.domain, b.page, count(r.hour_ts) AS lines, CAST(coalesce(sum(r.views), 0) AS BIGINT) AS views,
       CAST(count(DISTINCT r.hour_ts) AS INTEGER) AS hours
FROM bl b LEFT JOIN records r ON r.domain = b.domain AND r.page = b.page
GROUP BY b.domain, b.page"""
WILDCARD_EXCLUSION_IMPACT_SQL = _WITH + """
SELECT hour_ts, domain, count(*) AS lines, CAST(sum(views) AS BIGINT) AS views,
       count(DISTINCT page) AS pages
FROM kept k WHERE domain IN (SELECT domain FROM bl WHERE page = '')
GROUP BY 1, 2"""
BLACKLISTED_VIEW_SHARE_SQL = _WITH + """,
f AS (
  SELECT r.hour_ts, r.domain, r.views,
         EXISTS (SELECT 1 FROM bl WHERE bl.domain = r.domain AND bl.page = r.page) AS hit
  FROM records r
),
g AS (
  SELECT hour_ts, domain, CAST(sum(views) AS BIGINT) AS total_views,
         CAST(coalesce(sum(views) FILTER (WHERE hit), 0) AS BIGINT) AS blacklisted_views
  FROM f GROUP BY 1, 2
)
SELECT *, CASE WHEN total_views <> 0 THEN blacklisted_views / total_views END AS share FROM g"""
PAGE_KEY_NAME_COLLISIONS_SQL = _WITH + """,
k AS (SELECT domain, page FROM records UNION SELECT domain, page FROM bl_all),
n AS (SELECT domain || page AS name, domain, page, count(*) OVER (PARTITION BY domain || page) AS keys
      FROM k)
SELECT name, domain, page, CAST(keys AS INTEGER) AS keys FROM n WHERE keys > 1"""
BLACKLIST_GAPS_SQL = _REPORT + """,
listed AS (SELECT page, count(*) AS listed_domains FROM bl WHERE page <> '' GROUP BY page)
SELECT r.domain, r.page, l.listed_domains, CAST(count(*) AS INTEGER) AS hours, CAST(sum(r.views) AS BIGINT) AS views
FROM report r JOIN listed l ON l.page = r.page
GROUP BY r.domain, r.page, l.listed_domains"""
MOBILE_SHARE_BY_PAGE_SQL = _WITH + """,
parts AS (SELECT *, string_split(domain, '.') AS p FROM records),
sites AS (
  SELECT page, views, coalesce(p[2] = 'm', FALSE) AS mobile,
         CASE WHEN p[2] = 'm' THEN array_to_string(p[1:1] || p[3:], '.') ELSE domain END AS site
  FROM parts
),
sums AS (
  SELECT site, page, CAST(coalesce(sum(views) FILTER (WHERE NOT mobile), 0) AS BIGINT) AS desktop_views,
         CAST(coalesce(sum(views) FILTER (WHERE mobile), 0) AS BIGINT) AS mobile_views
  FROM sites GROUP BY site, page
)
SELECT *, CASE WHEN desktop_views + mobile_views <> 0
               THEN mobile_views / (desktop_views + mobile_views) END AS mobile_share
FROM sums"""


def forecast_domain_hourly_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each domain's views for the day after the last dumped hour."""
    series = materialize(profiles.domain_hour_series(_kept(spark, tables_dir)))
    return profiles.forecast_hourly_views(series)


def cluster_domains_by_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group domains by the shape of their daily traffic curve (k-means)."""
    series = profiles.domain_hour_series(_kept(spark, tables_dir))
    shapes = materialize(profiles.daily_profiles(series))
    return profiles.cluster_profiles(shapes).drop("profile")

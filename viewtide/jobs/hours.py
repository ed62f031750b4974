"""Jobs on the hour axis: parsing requested ranges, expanding them, and
planning which hours a backfill would read, skip or miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.functions import hours as H
from viewtide.jobs.common import RECORDS_SQL_CTES
from viewtide.operators.parse import annotate_lines
from viewtide.plans.backfill import table_line_reader
from viewtide.sources.dumps import with_known_dump_hour
from viewtide.plans import requests as R
from viewtide.sources import tables


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.parse_requests(tables.read_table(spark, tables_dir, tables.HOUR_REQUESTS))


def _completed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.COMPLETED_HOURS)


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.DUMP_FILES)


def parse_hour_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's start and end texts as zone-free hours, null when invalid."""
    return _parsed(spark, tables_dir).select("request_id", "start_ts", "end_ts", "valid")


def hours_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed whole hours from start to end of each valid request."""
    return (
        _parsed(spark, tables_dir)
        .where("valid")
        .select("request_id", H.hours_between(F.col("start_ts"), F.col("end_ts")).alias("hours"))
    )


def hour_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per valid request and hour of its half-open range."""
    return R.requested_hours(_parsed(spark, tables_dir))


def hour_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and zero-padded month, day and hour of each listed dump's hour."""
    hours = _files(spark, tables_dir).select(H.dump_hour(F.col("file_name")).alias("hour_ts"))
    return hours.where(F.col("hour_ts").isNotNull()).select(
        "hour_ts",
        F.year("hour_ts").alias("year"),
        H.month_text(F.col("hour_ts")).alias("month"),
        H.day_text(F.col("hour_ts")).alias("day"),
        H.hour_text(F.col("hour_ts")).alias("hour"),
    )


def hour_manifest(
    spark: SparkSession, tables_dir: str, base_url: str = H.DEFAULT_BASE_URL
) -> DataFrame:
    """Dump name, result name and download address of every requested hour."""
    hours = R.requested_hours(_parsed(spark, tables_dir))
    return R.manifest(hours, base_url).select(
        "request_id", "hour_ts", "input_name", "result_name", "url"
    )


def pending_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested hours of each request that are not yet completed."""
    hours = R.requested_hours(_parsed(spark, tables_dir))
    return R.pending_hours(hours, _completed(spark, tables_dir)).select("request_id", "hour_ts")


def input_availability(
    spark: SparkSession, tables_dir: str, base_url: str = H.DEFAULT_BASE_URL
) -> DataFrame:
    """Whether each pending hour's dump is present, with the address of a missing one."""
    hours = R.requested_hours(_parsed(spark, tables_dir))
    pending = R.pending_hours(hours, _completed(spark, tables_dir))
    marked = R.with_presence(pending, _files(spark, tables_dir))
    return marked.select(
        "request_id",
        "hour_ts",
        "file_name",
        "present",
        F.when(~F.col("present"), H.dump_url(F.col("hour_ts"), base_url)).alias("url"),
    )


def backfill_plan(
    spark: SparkSession, tables_dir: str, base_url: str = H.DEFAULT_BASE_URL
) -> DataFrame:
    """Per request and hour: names, address, and state completed, missing or pending."""
    hours = R.requested_hours(_parsed(spark, tables_dir))
    marked = R.with_presence(R.with_completion(hours, _completed(spark, tables_dir)), _files(spark, tables_dir))
    state = (
        F.when(F.col("completed"), F.lit("completed"))
        .when(~F.col("present"), F.lit("missing"))
        .otherwise(F.lit("pending"))
    )
    return R.manifest(marked, base_url).select(
        "request_id", "hour_ts", "input_name", "result_name", "url", state.alias("state")
    )


def backfill_request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: would it run, and how many hours are requested, pending and missing.

    Nothing is written.  Requests are judged independently against the
    progress table as it stands, and only the dumps of pending, present hours
    (the ones a run would read) are checked for malformed lines.
    """
    parsed = _parsed(spark, tables_dir)
    hours = R.requested_hours(parsed)
    marked = R.with_presence(R.with_completion(hours, _completed(spark, tables_dir)), _files(spark, tables_dir))
    # Only the dumps a run would read can make it fail: read just those files.
    to_read = marked.where(~F.col("completed") & F.col("present")).select("file_name").distinct()
    names = [r["file_name"] for r in to_read.collect()]
    reader = table_line_reader(tables.read_table(spark, tables_dir, tables.DUMP_LINES))
    annotated = annotate_lines(with_known_dump_hour(reader(names)))
    bad_hours = R.malformed_hours(annotated).withColumn("malformed", F.lit(True))
    marked = marked.join(bad_hours, ["hour_ts"], "left")
    pending = ~F.col("completed")
    counts = marked.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("requested_hours"),
        F.count_if(pending).cast("int").alias("pending_hours"),
        F.count_if(pending & ~F.col("present")).cast("int").alias("missing_hours"),
        F.count_if(pending & F.col("present") & F.col("malformed").isNotNull()).alias("bad"),
    )
    joined = parsed.join(counts, ["request_id"], "left")
    requested = F.coalesce(F.col("requested_hours"), F.lit(0))
    status = (
        F.when(~F.col("valid"), F.lit("invalid"))
        .when(requested == 0, F.lit("empty"))
        .when((F.col("missing_hours") > 0) & (F.col("missing") == "fail"), F.lit("missing_input"))
        .when(F.col("bad") > 0, F.lit("malformed_input"))
        .otherwise(F.lit("ok"))
    )
    valid = F.col("valid")
    return joined.select(
        "request_id",
        status.alias("status"),
        F.when(valid, requested).cast("int").alias("requested_hours"),
        F.when(valid, F.coalesce(F.col("pending_hours"), F.lit(0))).cast("int").alias("pending_hours"),
        F.when(valid, F.coalesce(F.col("missing_hours"), F.lit(0))).cast("int").alias("missing_hours"),
    )


def _dump_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = _files(spark, tables_dir)
    return files.withColumn("hour_ts", H.dump_hour(F.col("file_name"))).where(
        F.col("hour_ts").isNotNull()
    )


def dump_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours between the first and last dump whose dump is missing, empty or zero bytes."""
    listing = _dump_listing(spark, tables_dir)
    span = listing.agg(F.min("hour_ts").alias("first"), F.max("hour_ts").alias("last"))
    all_hours = span.select(
        F.explode(H.hour_range(F.col("first"), F.col("last") + F.expr("INTERVAL 1 HOUR"))).alias(
            "hour_ts"
        )
    )
    # Files with at least one line: the distinct names of the line table.
    lines = tables.read_table(spark, tables_dir, tables.DUMP_LINES)
    with_lines = lines.select("file_name").distinct().withColumn("has_lines", F.lit(True))
    files = listing.join(with_lines, ["file_name"], "left").select(
        "hour_ts", "size_bytes", F.coalesce(F.col("has_lines"), F.lit(False)).alias("has_lines")
    )
    status = (
        F.when(F.col("size_bytes").isNull(), F.lit("missing"))
        .when(F.col("size_bytes") == 0, F.lit("zero_byte"))
        .when(~F.col("has_lines"), F.lit("no_lines"))
    )
    return (
        all_hours.join(files, ["hour_ts"], "left")
        .select("hour_ts", status.alias("status"))
        .where(F.col("status").isNotNull())
    )


def late_file_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag of each dump's arrival after its hour ended, and whether it came out of order.

    The listing holds one row per file, so the ordering window over it is small.
    """
    listing = _dump_listing(spark, tables_dir)
    later = Window.orderBy(F.col("hour_ts").asc()).rowsBetween(1, Window.unboundedFollowing)
    end_of_hour = F.col("hour_ts") + F.expr("INTERVAL 1 HOUR")
    earliest_later = F.min("arrived_at").over(later)
    return listing.select(
        "hour_ts",
        "arrived_at",
        F.timestamp_diff("SECOND", end_of_hour, F.col("arrived_at")).cast("bigint").alias(
            "lag_seconds"
        ),
        F.coalesce(earliest_later < F.col("arrived_at"), F.lit(False)).alias("out_of_order"),
    )


def stale_completed_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed hours whose dump landed after the hour was last recorded."""
    last = _completed(spark, tables_dir).groupBy("hour_ts").agg(F.max("finished_at").alias("finished_at"))
    listing = _dump_listing(spark, tables_dir).select("hour_ts", "arrived_at")
    return (
        last.join(listing, ["hour_ts"])
        .where(F.col("arrived_at") > F.col("finished_at"))
        .select("hour_ts", "finished_at", "arrived_at")
    )


_REQUEST_CTES = r"""
req AS (
  SELECT request_id, coalesce(match_mode, 'exact') AS match, coalesce(on_missing, 'fail') AS missing,
         CASE WHEN regexp_full_match(start_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}:[0-9]{1,2}')
              THEN try_strptime(start_text, '%Y-%m-%d:%H') END AS start_ts,
         CASE WHEN regexp_full_match(end_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}:[0-9]{1,2}')
              THEN try_strptime(end_text, '%Y-%m-%d:%H') END AS end_ts
  FROM hour_requests
),
req_v AS (SELECT *, start_ts IS NOT NULL AND end_ts IS NOT NULL AS valid FROM req),
req_hours AS (
  SELECT request_id, unnest(range(start_ts, end_ts, INTERVAL 1 HOUR)) AS hour_ts
  FROM req_v WHERE valid AND end_ts > start_ts
),
done AS (SELECT DISTINCT hour_ts FROM completed_hours),
present AS (
  SELECT DISTINCT try_strptime(substr(file_name, 11, 11), '%Y%m%d-%H') AS hour_ts
  FROM dump_files
  WHERE size_bytes > 0 AND regexp_full_match(file_name, 'pageviews-[0-9]{8}-[0-9]{2}0000\.gz')
),
marked AS (
  SELECT h.request_id, h.hour_ts,
         h.hour_ts IN (SELECT hour_ts FROM done) AS completed,
         h.hour_ts IN (SELECT hour_ts FROM present WHERE hour_ts IS NOT NULL) AS present,
         'pageviews-' || strftime(h.hour_ts, '%Y%m%d-%H') || '0000.gz' AS input_name,
         'pageviews-result-' || strftime(h.hour_ts, '%Y%m%d-%H') || '0000' AS result_name,
         'https://dumps.wikimedia.org/other/pageviews/' || strftime(h.hour_ts, '%Y/%Y-%m/')
           || 'pageviews-' || strftime(h.hour_ts, '%Y%m%d-%H') || '0000.gz' AS url
  FROM req_hours h
)
"""

PARSE_HOUR_STAMP_SQL = "WITH" + _REQUEST_CTES + "SELECT request_id, start_ts, end_ts, valid FROM req_v"
HOURS_BETWEEN_SQL = "WITH" + _REQUEST_CTES + """
SELECT request_id, CAST((epoch(end_ts) - epoch(start_ts)) / 3600 AS INTEGER) AS hours
FROM req_v WHERE valid"""
HOUR_RANGE_SQL = "WITH" + _REQUEST_CTES + "SELECT request_id, hour_ts FROM req_hours"
HOUR_PARTS_SQL = r"""
WITH h AS (
  SELECT try_strptime(substr(file_name, 11, 11), '%Y%m%d-%H') AS hour_ts FROM dump_files
  WHERE regexp_full_match(file_name, 'pageviews-[0-9]{8}-[0-9]{2}0000\.gz')
)
SELECT hour_ts, CAST(year(hour_ts) AS INTEGER) AS year, strftime(hour_ts, '%m') AS month,
       strftime(hour_ts, '%d') AS day, strftime(hour_ts, '%H') AS hour
FROM h WHERE hour_ts IS NOT NULL"""
HOUR_MANIFEST_SQL = (
    "WITH" + _REQUEST_CTES + "SELECT request_id, hour_ts, input_name, result_name, url FROM marked"
)
PENDING_HOURS_SQL = "WITH" + _REQUEST_CTES + "SELECT request_id, hour_ts FROM marked WHERE NOT completed"
INPUT_AVAILABILITY_SQL = "WITH" + _REQUEST_CTES + """
SELECT request_id, hour_ts, input_name AS file_name, present, CASE WHEN NOT present THEN url END AS url
FROM marked WHERE NOT completed"""
BACKFILL_PLAN_SQL = "WITH" + _REQUEST_CTES + """
SELECT request_id, hour_ts, input_name, result_name, url,
       CASE WHEN completed THEN 'completed' WHEN NOT present THEN 'missing' ELSE 'pending' END AS state
FROM marked"""
DUMP_COVERAGE_GAPS_SQL = r"""
WITH listing AS (
  SELECT file_name, size_bytes, try_strptime(substr(file_name, 11, 11), '%Y%m%d-%H') AS hour_ts
  FROM dump_files WHERE regexp_full_match(file_name, 'pageviews-[0-9]{8}-[0-9]{2}0000\.gz')
),
span AS (
  SELECT unnest(range(min(hour_ts), max(hour_ts) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour_ts
  FROM listing WHERE hour_ts IS NOT NULL
),
with_lines AS (SELECT DISTINCT file_name FROM dump_lines)
SELECT s.hour_ts,
       CASE WHEN l.file_name IS NULL THEN 'missing' WHEN l.size_bytes = 0 THEN 'zero_byte'
            ELSE 'no_lines' END AS status
FROM span s LEFT JOIN listing l ON l.hour_ts = s.hour_ts
WHERE l.file_name IS NULL OR l.size_bytes = 0
   OR l.file_name NOT IN (SELECT file_name FROM with_lines)"""
LATE_FILE_ARRIVALS_SQL = r"""
WITH listing AS (
  SELECT arrived_at, try_strptime(substr(file_name, 11, 11), '%Y%m%d-%H') AS hour_ts
  FROM dump_files WHERE regexp_full_match(file_name, 'pageviews-[0-9]{8}-[0-9]{2}0000\.gz')
)
SELECT a.hour_ts, a.arrived_at,
       CAST(trunc(epoch(a.arrived_at) - epoch(a.hour_ts + INTERVAL 1 HOUR)) AS BIGINT) AS lag_seconds,
       EXISTS (SELECT 1 FROM listing b WHERE b.hour_ts > a.hour_ts AND b.arrived_at < a.arrived_at)
         AS out_of_order
FROM listing a WHERE a.hour_ts IS NOT NULL"""
STALE_COMPLETED_HOURS_SQL = r"""
WITH last AS (SELECT hour_ts, max(finished_at) AS finished_at FROM completed_hours GROUP BY hour_ts),
listing AS (
  SELECT arrived_at, try_strptime(substr(file_name, 11, 11), '%Y%m%d-%H') AS hour_ts
  FROM dump_files WHERE regexp_full_match(file_name, 'pageviews-[0-9]{8}-[0-9]{2}0000\.gz')
)
SELECT l.hour_ts, l.finished_at, d.arrived_at
FROM last l JOIN listing d ON d.hour_ts = l.hour_ts
WHERE d.arrived_at > l.finished_at"""
BACKFILL_REQUEST_OUTCOMES_SQL = "WITH" + RECORDS_SQL_CTES + "," + _REQUEST_CTES + """,
bad_hours AS (SELECT DISTINCT hour_ts FROM annotated WHERE NOT (views_ok AND size_ok)),
counts AS (
  SELECT request_id, count(*) AS requested,
         count(*) FILTER (WHERE NOT completed) AS pending,
         count(*) FILTER (WHERE NOT completed AND NOT present) AS missing_n,
         count(*) FILTER (WHERE NOT completed AND present
                          AND hour_ts IN (SELECT hour_ts FROM bad_hours)) AS bad
  FROM marked GROUP BY request_id
)
SELECT r.request_id,
       CASE WHEN NOT r.valid THEN 'invalid'
            WHEN coalesce(c.requested, 0) = 0 THEN 'empty'
            WHEN c.missing_n > 0 AND r.missing = 'fail' THEN 'missing_input'
            WHEN c.bad > 0 THEN 'malformed_input' ELSE 'ok' END AS status,
       CASE WHEN r.valid THEN CAST(coalesce(c.requested, 0) AS INTEGER) END AS requested_hours,
       CASE WHEN r.valid THEN CAST(coalesce(c.pending, 0) AS INTEGER) END AS pending_hours,
       CASE WHEN r.valid THEN CAST(coalesce(c.missing_n, 0) AS INTEGER) END AS missing_hours
FROM req_v r LEFT JOIN counts c ON c.request_id = r.request_id"""

"""Backfill requests: hour ranges, progress and input availability.

A request names a half-open range of hours ``[start, end)`` as
``yyyy-M-d:H`` texts.  Its requested hours are expanded as rows, hours already
in the progress table are left out (they are never recomputed), and each
remaining hour is matched with its dump in the folder listing.  A dump counts
as present only when the listing names exactly ``pageviews-yyyyMMdd-HH0000.gz``
with a size above zero.

These tables hold one row per hour, so they stay small next to the dumps; the
joins between them are left to the optimizer, which broadcasts by file size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions import hours as H
from viewtide.operators.parse import malformed_lines

MATCH_DEFAULT = "exact"
ON_MISSING_DEFAULT = "fail"


class InvalidRequestError(ValueError):
    """A start or end text is not a valid ``yyyy-M-d:H`` hour."""


class MissingInputError(RuntimeError):
    """Pending hours have no dump; the message names their download addresses."""


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``start_ts``, ``end_ts``, ``valid`` and resolved ``match``/``missing`` modes."""
    start = H.parse_hour_text(F.col("start_text"))
    end = H.parse_hour_text(F.col("end_text"))
    return requests.select(
        "request_id",
        start.alias("start_ts"),
        end.alias("end_ts"),
        (start.isNotNull() & end.isNotNull()).alias("valid"),
        F.coalesce(F.col("match_mode"), F.lit(MATCH_DEFAULT)).alias("match"),
        F.coalesce(F.col("on_missing"), F.lit(ON_MISSING_DEFAULT)).alias("missing"),
    )


def requested_hours(parsed: DataFrame) -> DataFrame:
    """One ``(request_id, hour_ts)`` row per hour of each valid request's range."""
    return parsed.where("valid").select(
        "request_id", F.explode(H.hour_range(F.col("start_ts"), F.col("end_ts"))).alias("hour_ts")
    )


def completed_set(completed: DataFrame) -> DataFrame:
    """Distinct completed hours (an hour recorded by two runs is one hour)."""
    return completed.select("hour_ts").distinct()


def with_completion(hours: DataFrame, completed: DataFrame) -> DataFrame:
    """Add ``completed``: the hour is in the progress table."""
    done = completed_set(completed).withColumn("completed", F.lit(True))
    return hours.join(done, ["hour_ts"], "left").withColumn(
        "completed", F.coalesce(F.col("completed"), F.lit(False))
    )


def pending_hours(hours: DataFrame, completed: DataFrame) -> DataFrame:
    """Requested hours that have no result yet."""
    return hours.join(completed_set(completed), ["hour_ts"], "left_anti")


def present_dumps(dump_files: DataFrame) -> DataFrame:
    """Hours whose dump is listed under its exact name with a size above zero."""
    return (
        dump_files.where(F.col("size_bytes") > 0)
        .select(H.dump_hour(F.col("file_name")).alias("hour_ts"))
        .where(F.col("hour_ts").isNotNull())
        .distinct()
    )


def with_presence(hours: DataFrame, dump_files: DataFrame) -> DataFrame:
    """Add ``file_name`` (the dump's name) and ``present``."""
    present = present_dumps(dump_files).withColumn("present", F.lit(True))
    return (
        hours.join(present, ["hour_ts"], "left")
        .withColumn("present", F.coalesce(F.col("present"), F.lit(False)))
        .withColumn("file_name", H.dump_file_name(F.col("hour_ts")))
    )


def manifest(hours: DataFrame, base_url: str = H.DEFAULT_BASE_URL) -> DataFrame:
    """Add the dump name, the result name and the download address of each hour."""
    return hours.withColumns(
        {
            "input_name": H.dump_file_name(F.col("hour_ts")),
            "result_name": H.result_name(F.col("hour_ts")),
            "url": H.dump_url(F.col("hour_ts"), base_url),
        }
    )


def malformed_hours(annotated: DataFrame) -> DataFrame:
    """Hours whose dump holds at least one malformed line."""
    return malformed_lines(annotated).select("hour_ts").distinct()

"""Column expressions for the hour axis.

Hours are zone-free ``timestamp_ntz`` values, so every day has 24 of them and
no session time zone can shift a label.  Labels are built from ``year``,
``month``, ``day`` and ``hour`` with ``format_string``, never ``date_format``,
which would consult the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name of an hourly dump, e.g. pageviews-20190501-230000.gz: yyyyMMdd with
# month 01-12 and day 01-31, then HH from 00 to 23.  \z anchors at the very end.
DUMP_NAME_PATTERN = (
    r"^pageviews-[0-9]{4}(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])-(?:[01][0-9]|2[0-3])0000\.gz\z"
)
# A requested hour, year-month-day:hour, zero padding optional (yyyy-M-d:H).
HOUR_TEXT_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})\z"
# Public address of the hourly page-view dumps; files sit under yyyy/yyyy-MM/.
DEFAULT_BASE_URL = "https://dumps.wikimedia.org/other/pageviews/"


def _hour_from_groups(text: Column, pattern: str) -> Column:
    parts = [F.regexp_extract(text, pattern, i) for i in (1, 2, 3, 4)]
    matched = text.rlike(pattern)
    stamp = F.try_make_timestamp_ntz(
        parts[0].cast("int"),
        parts[1].cast("int"),
        parts[2].cast("int"),
        parts[3].cast("int"),
        F.lit(0),
        F.lit(0),
    )
    return F.when(matched, stamp)


def _dump_name_fields(file_name: Column) -> tuple[Column, Column, Column, Column]:
    parts = [(11, 4), (15, 2), (17, 2), (20, 2)]
    year, month, day, hour = (F.substring(file_name, p, n).try_cast("int") for p, n in parts)
    return year, month, day, hour


def is_dump_name(file_name: Column) -> Column:
    """True for ``pageviews-yyyyMMdd-HH0000.gz`` with a real calendar date and hour 00-23.

    Partial downloads (``.gz.part``), checksum lists and impossible dates or
    hours are not dumps.  One anchored pattern checks the shape, the month,
    day and hour ranges; only days 29-31 need the month's length.
    """
    year, month, day, _ = _dump_name_fields(file_name)
    # Guarded so the date is valid even if evaluated for a name that failed the pattern.
    safe_month = F.when(month.between(1, 12), month).otherwise(F.lit(1))
    month_length = F.dayofmonth(F.last_day(F.make_date(year, safe_month, F.lit(1))))
    day_fits = F.when(day <= 28, F.lit(True)).otherwise(day <= month_length)
    return F.when(file_name.rlike(DUMP_NAME_PATTERN), (year >= 1) & day_fits).otherwise(F.lit(False))


def dump_hour_unchecked(file_name: Column) -> Column:
    """Hour of a file name already known to satisfy ``is_dump_name``."""
    year, month, day, hour = _dump_name_fields(file_name)
    return F.to_timestamp_ntz(F.make_date(year, month, day)) + F.make_dt_interval(hours=hour)


def dump_hour(file_name: Column) -> Column:
    """Hour of a dump file ``pageviews-yyyyMMdd-HH0000.gz``; null for any other name."""
    return F.when(is_dump_name(file_name), dump_hour_unchecked(file_name))


def parse_hour_text(text: Column) -> Column:
    """Read ``yyyy-M-d:H`` into an hour; null for any other text.

    Zero padding is optional; spaces, hour 24 and impossible dates are invalid.
    """
    return _hour_from_groups(text, HOUR_TEXT_PATTERN)


def hours_between(start: Column, end: Column) -> Column:
    """Signed number of whole hours from ``start`` to ``end``."""
    return F.timestamp_diff("HOUR", start, end).cast("int")


def hour_range(start: Column, end: Column) -> Column:
    """Array of the hours ``start <= h < end``; empty when ``end <= start``.

    ``sequence`` always includes its end and rejects a reversed range, so the
    range runs to ``greatest(start, end)`` and the end is filtered out.
    """
    full = F.sequence(start, F.greatest(start, end), F.expr("INTERVAL 1 HOUR"))
    return F.filter(full, lambda h: h < end)


def year_text(hour: Column) -> Column:
    """Four-digit year of ``hour``."""
    return F.format_string("%04d", F.year(hour))


def month_text(hour: Column) -> Column:
    """Two-digit month of ``hour``, ``01`` to ``12``."""
    return F.format_string("%02d", F.month(hour))


def day_text(hour: Column) -> Column:
    """Two-digit day of month of ``hour``."""
    return F.format_string("%02d", F.dayofmonth(hour))


def hour_text(hour: Column) -> Column:
    """Two-digit hour of day of ``hour``, ``00`` to ``23``."""
    return F.format_string("%02d", F.hour(hour))


def hour_label(hour: Column) -> Column:
    """``yyyyMMdd-HH``: the hour as it appears in file names and report folders."""
    return F.format_string(
        "%04d%02d%02d-%02d", F.year(hour), F.month(hour), F.dayofmonth(hour), F.hour(hour)
    )


def dump_file_name(hour: Column) -> Column:
    """``pageviews-yyyyMMdd-HH0000.gz``."""
    return F.concat(F.lit("pageviews-"), hour_label(hour), F.lit("0000.gz"))


def result_name(hour: Column) -> Column:
    """``pageviews-result-yyyyMMdd-HH0000``."""
    return F.concat(F.lit("pageviews-result-"), hour_label(hour), F.lit("0000"))


def dump_url(hour: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    """``<base_url>yyyy/yyyy-MM/<dump file name>``; its last segment is the file name."""
    return F.concat(
        F.lit(base_url),
        year_text(hour),
        F.lit("/"),
        year_text(hour),
        F.lit("-"),
        month_text(hour),
        F.lit("/"),
        dump_file_name(hour),
    )

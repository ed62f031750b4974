"""Turning dump lines into typed page-view records.

``annotate_lines`` parses every line once and keeps two validity flags; the
other operators select valid records, list malformed lines, or guard a run so
that any malformed line fails it.  The flags are computed on the raw lines, so
a malformed line is caught even when a later step (the blacklist) would have
removed its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.lines import (
    DOMAIN,
    PAGE,
    RESPONSE_SIZE,
    VIEWS,
    count_is_valid,
    count_value,
    line_is_well_formed,
    raw_field,
    split_fields,
    text_field,
)

RECORD_COLUMNS = ["hour_ts", "domain", "page", "views", "response_size"]

ON_MALFORMED = ("fail", "drop")
# Start of the error raised by a strict run at a malformed line.
MALFORMED_MARK = "malformed count in "


class MalformedInputError(ValueError):
    """A dump line holds a count that is not a 64-bit integer."""


def annotate_lines(dumps: DataFrame) -> DataFrame:
    """Parse ``hour_ts, file_name, line`` rows.

    Adds ``domain, page, views, response_size`` (counts null when malformed)
    and the flags ``views_ok`` and ``size_ok``.
    """
    fields = split_fields(F.col("line"))
    raw_views = raw_field(fields, VIEWS)
    raw_size = raw_field(fields, RESPONSE_SIZE)
    return dumps.select(
        "hour_ts",
        "file_name",
        "line",
        text_field(fields, DOMAIN).alias("domain"),
        text_field(fields, PAGE).alias("page"),
        count_value(raw_views).alias("views"),
        count_value(raw_size).alias("response_size"),
        count_is_valid(raw_views).alias("views_ok"),
        count_is_valid(raw_size).alias("size_ok"),
    )


def is_well_formed():
    """Both count flags of an annotated line hold."""
    return F.col("views_ok") & F.col("size_ok")


def _malformed(annotated: DataFrame) -> DataFrame:
    # The same test as the flags, on the raw line, so the filter runs at the scan.
    return annotated.where(~line_is_well_formed(F.col("line")))


def malformed_lines(annotated: DataFrame) -> DataFrame:
    """Lines with an invalid count: ``hour_ts, file_name, line``."""
    return _malformed(annotated).select("hour_ts", "file_name", "line")


def field_at_fault():
    """Which count of a malformed annotated line is invalid: ``views``, ``response_size`` or ``both``."""
    return (
        F.when(~F.col("views_ok") & ~F.col("size_ok"), F.lit("both"))
        .when(~F.col("views_ok"), F.lit("views"))
        .otherwise(F.lit("response_size"))
    )


def quarantine(annotated: DataFrame) -> DataFrame:
    """Malformed lines with the field at fault: ``views``, ``response_size`` or ``both``.

    A page title holding a space shifts the fields, so its next word is judged
    as the views count.
    """
    return _malformed(annotated).select("file_name", "hour_ts", "line", field_at_fault().alias("bad_field"))


def guard_well_formed(annotated: DataFrame) -> DataFrame:
    """Fail the whole run at the first malformed line.

    The check is a filter on the raw lines, so it fires under any action
    (``count`` included) and before the blacklist could hide the line.
    """
    message = F.concat(F.lit(MALFORMED_MARK), F.col("file_name"), F.lit(": "), F.col("line"))
    return annotated.where(F.assert_true(line_is_well_formed(F.col("line")), message).isNull())


def page_view_records(
    annotated: DataFrame, on_malformed: str = "drop", keep: list[str] | None = None
) -> DataFrame:
    """Typed records ``hour_ts, domain, page, views, response_size``.

    ``on_malformed='drop'`` leaves malformed lines out; ``'fail'`` makes the
    run fail at the first one.  ``keep`` names extra columns to carry along.
    """
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}, not {on_malformed!r}")
    if on_malformed == "fail":
        checked = guard_well_formed(annotated)
    else:
        # Filtering on the raw line (not the parsed flags) keeps the check at
        # the scan, so the line is split once, by the projection above it.
        checked = annotated.where(line_is_well_formed(F.col("line")))
    return checked.select(*RECORD_COLUMNS, *(keep or []))


def project_page_key(records: DataFrame) -> DataFrame:
    """Narrow records to their ``(domain, page)`` key."""
    return records.select("domain", "page")


def drop_empty_keys(records: DataFrame) -> DataFrame:
    """Remove records whose domain and page are both empty."""
    return records.where((F.col("domain") != F.lit("")) | (F.col("page") != F.lit("")))

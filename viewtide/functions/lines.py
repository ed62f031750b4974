"""Column expressions for the page-view line format.

A dump line reads ``domain page views response_size``.  It is split on every
single space, so a run of spaces yields empty fields and a tab is an ordinary
character.  An absent or empty field defaults to ``""`` (texts) or ``0``
(counts); fields after the fourth are ignored.  A count that is present and
non-empty must be an optional sign followed by ASCII digits whose value fits a
signed 64-bit integer; anything else makes the line malformed.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = " "
# Characters a count may hold: a sign and ASCII digits.  The cast then accepts
# only an optional leading sign followed by digits within 64 bits.
COUNT_CHARACTERS = "+-0123456789"

DOMAIN, PAGE, VIEWS, RESPONSE_SIZE = 0, 1, 2, 3

# A line whose counts are well formed: a domain, then optionally the page,
# views, response size and anything after, separated by single spaces; each
# count empty or an optional sign and ASCII digits.  (?s) lets the ignored
# tail hold any character; \z anchors at the very end (Java's $ would accept a
# trailing line break).
WELL_FORMED_LINE = r"(?s)^[^ ]*(?: [^ ]*(?: (?:[+-]?[0-9]+)?(?: (?:[+-]?[0-9]+)?(?: .*)?)?)?)?\z"
# Only a count of 19 or more digits can fall outside the 64-bit range.
LONG_DIGIT_RUN = "[0-9]{19}"


def split_fields(line: Column) -> Column:
    """All space-separated fields of ``line``, empty ones included."""
    return F.split(line, FIELD_SEPARATOR, -1)


def raw_field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, null when absent."""
    return F.get(fields, index)


def text_field(fields: Column, index: int) -> Column:
    """A text field, ``""`` when absent."""
    return F.coalesce(raw_field(fields, index), F.lit(""))


def _signed_digits(raw: Column) -> Column:
    """``raw`` holds only signs and ASCII digits.

    The cast alone is not enough: it trims surrounding whitespace (tabs,
    carriage returns) that makes a dump line malformed.
    """
    return F.translate(raw, COUNT_CHARACTERS, "") == F.lit("")


def count_value(raw: Column) -> Column:
    """The value of a count field: 0 when absent or empty, null when malformed."""
    return F.coalesce(
        F.when(raw.isNull() | (raw == F.lit("")), F.lit(0).cast("bigint")),
        F.when(_signed_digits(raw), raw.try_cast("bigint")),
    )


def count_is_valid(raw: Column) -> Column:
    """True when a raw count field is absent, empty, or a 64-bit integer."""
    return count_value(raw).isNotNull()


def line_is_well_formed(line: Column) -> Column:
    """True when both count fields of ``line`` are absent, empty or 64-bit integers.

    Evaluated on the raw line with one regular expression, so a filter on it
    runs at the scan; the exact range check (splitting the line) runs only for
    lines holding a run of 19 or more digits.
    """
    fields = split_fields(line)
    in_range = count_is_valid(raw_field(fields, VIEWS)) & count_is_valid(
        raw_field(fields, RESPONSE_SIZE)
    )
    return line.rlike(WELL_FORMED_LINE) & (~line.rlike(LONG_DIGIT_RUN) | in_range)


def page_key_name(domain: Column, page: Column) -> Column:
    """Domain and page joined with no separator.

    Not unique: ``("xy", ".mZ")`` and ``("xy.m", "Z")`` share ``"xy.mZ"``, so
    the name must never stand in for the two-column key.
    """
    return F.concat(domain, page)


def format_line(domain: Column, page: Column, views: Column, response_size: Column) -> Column:
    """Render ``domain page views response_size`` with plain decimal counts.

    The line parser reads the result back to the same values whenever the
    domain and page hold no space.
    """
    return F.concat_ws(
        FIELD_SEPARATOR, domain, page, views.cast("string"), response_size.cast("string")
    )

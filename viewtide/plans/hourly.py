"""The hourly top-pages report: from raw dump lines to the most viewed pages.

One lazy plan covers every hour at once, because the hour is a column:
parse -> (check counts) -> sum per page and hour -> exclude blacklisted keys ->
top 25 per domain and hour -> drop the empty key.  The empty key is removed
after the cut, so it can hold one of the 25 places of domain ``""`` and leave a
gap in that domain's ranks.

Summing first gives the same report and leaves each page one row per hour, so
even a blacklist too large to broadcast meets no crowded key.

The physical plan is a scan with an inline parse, a partial and final hash
aggregate on ``(hour_ts, domain, page)``, a broadcast anti join, a partial
group limit, one shuffle on ``(hour_ts, domain)`` and the final window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from viewtide.operators.blacklist import exclude_blacklisted
from viewtide.operators.parse import annotate_lines, drop_empty_keys, malformed_lines, page_view_records
from viewtide.operators.ranking import TOP_PAGES, sum_page_totals, top_pages_per_domain

REPORT_COLUMNS = ["hour_ts", "domain", "page", "views", "response_size", "rank"]


def kept_records(
    dumps: DataFrame, keys: DataFrame, match: str = "exact", on_malformed: str = "drop"
) -> DataFrame:
    """Valid records of ``hour_ts, file_name, line`` dumps after the blacklist."""
    records = page_view_records(annotate_lines(dumps), on_malformed)
    return exclude_blacklisted(records, keys, match)


def top_pages_report(
    records: DataFrame, n: int = TOP_PAGES, period: str = "hour_ts"
) -> DataFrame:
    """Sum kept records per page and period, keep the top ``n`` per domain, drop the empty key."""
    return report_from_totals(sum_page_totals(records, (period, "domain", "page")), n, period)


def report_from_totals(totals: DataFrame, n: int = TOP_PAGES, period: str = "hour_ts") -> DataFrame:
    """The report from page totals already summed per ``period``.

    Analyses that need both the report and other views of the same totals
    save one of them first, so the dumps are scanned once.
    """
    ranked = top_pages_per_domain(totals, n, period)
    return drop_empty_keys(ranked).select(period, "domain", "page", "views", "response_size", "rank")


def hourly_top_pages(
    dumps: DataFrame,
    keys: DataFrame,
    n: int = TOP_PAGES,
    match: str = "exact",
    on_malformed: str = "fail",
) -> DataFrame:
    """Top ``n`` pages of each domain for every hour in ``dumps``.

    ``dumps`` holds ``hour_ts, file_name, line``; ``keys`` the blacklist
    ``(domain, page)`` entries.  ``match`` is ``exact`` or ``domain``.
    With ``on_malformed='fail'`` any malformed count, even on a blacklisted
    line, fails the run when it executes; ``'drop'`` leaves such lines out.
    """
    records = page_view_records(annotate_lines(dumps), on_malformed)
    return report_from_totals(exclude_blacklisted(sum_page_totals(records), keys, match), n)


def unless_malformed(result: DataFrame, dumps: DataFrame) -> DataFrame:
    """``result`` when no line of ``dumps`` is malformed, otherwise no rows.

    This is how a strict run reports failure as a query result: all rows or
    none.  The check is an uncorrelated ``EXISTS`` over the raw lines, run
    before the main plan, which stops at the first malformed line.  Gating the
    input lines rather than the final rows puts the filter at the scan.
    """
    bad = malformed_lines(annotate_lines(dumps))
    return result.where(~bad.exists())


"""Physical plan shape of the flagship report: what must hold at scale."""

import contextlib
import io
import re

from viewtide.jobs import analytics, reports


def explained(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_report_plan(spark, sf001):
    text = explained(reports.hourly_top_pages_lenient(spark, sf001))
    # The blacklist is a broadcast anti join, below the aggregate.
    assert "BroadcastHashJoin LeftAnti" in text
    # Top-k is limited per task before the shuffle on (hour_ts, domain).
    assert "WindowGroupLimit" in text
    # No Python in the plan.
    assert "Python" not in text and "ArrowEval" not in text
    # Only the dump files are scanned, and only the two columns needed.
    assert "In(file_name, [pageviews-" in text
    assert "ReadSchema: struct<file_name:string,line:string>" in text
    # Partial aggregation before the shuffle.
    assert text.count("HashAggregate") >= 2


def test_sliding_windows_sum_copies_where_they_are(spark, sf001):
    text = explained(analytics.sliding_window_top_pages(spark, sf001))
    # The totals are placed by page before they are copied; their sums per window need no shuffle.
    assert re.search(r"hashpartitioning\(domain#\d+, page#\d+, \d+\), REPARTITION_BY_COL", text)
    assert not re.search(r"hashpartitioning\(window_start#\d+, domain#\d+, page#", text)


def test_sliding_windows_take_more_tasks_for_more_totals(spark, sf001, monkeypatch):
    monkeypatch.setattr("viewtide.plans.analytics.TASK_TOTALS", 100)
    parts = re.search(r"hashpartitioning\(domain#\d+, page#\d+, (\d+)\)", explained(analytics.sliding_window_top_pages(spark, sf001)))
    assert int(parts[1]) > 100

"""Planning jobs on a small made-up workspace with the awkward cases."""

import datetime as dt

import pytest

from helpers import write_workspace
from viewtide.jobs import hours

def H(day, hour):
    """An hour of May 2019."""
    return dt.datetime(2019, 5, day, hour)


@pytest.fixture(scope="module")
def workspace(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("planning")
    arrived = dt.datetime(2019, 5, 3)
    return write_workspace(
        spark,
        root,
        # Made-up dump lines; the partial download's lines must be ignored.
        dump_lines=[
            ("pageviews-20190501-220000.gz", "en A 1 0"),
            ("pageviews-20190502-000000.gz.part", "en A 5.0 0"),
        ],
        blacklist=["en B"],
        completed=[(H(1, 22), 1, arrived), (H(1, 22), 2, arrived)],
        requests=[
            (1, "2019-05-01:22", "2019-05-02:02", None, None, arrived),
            (2, "2019-5-1:23 ", "2019-05-02:02", "exact", "skip", arrived),
            (3, "2019-5-2:1", "2019-05-02:02", "exact", "fail", arrived),
        ],
        files=[
            ("pageviews-20190501-220000.gz", 10, arrived),
            ("pageviews-20190501-230000.gz", 0, arrived),
            ("pageviews-20190502-000000.gz.part", 5, arrived),
            ("pageviews-20190502-010000.gz", 10, arrived),
            ("md5sums.txt", 1, arrived),
        ],
    )


def test_pending_hours(spark, workspace):
    got = sorted((r["request_id"], r["hour_ts"]) for r in hours.pending_hours(spark, workspace).collect())
    assert got == [(1, H(1, 23)), (1, H(2, 0)), (1, H(2, 1)), (3, H(2, 1))]


def test_input_availability(spark, workspace):
    got = {
        (r["request_id"], r["hour_ts"]): (r["present"], r["url"])
        for r in hours.input_availability(spark, workspace, base_url="https://example.org/").collect()
    }
    assert got[(1, H(1, 23))] == (False, "https://example.org/2019/2019-05/pageviews-20190501-230000.gz")
    assert got[(1, H(2, 0))] == (False, "https://example.org/2019/2019-05/pageviews-20190502-000000.gz")
    assert got[(1, H(2, 1))] == (True, None)


def test_coverage_gaps(spark, workspace):
    got = sorted((r["hour_ts"], r["status"]) for r in hours.dump_coverage_gaps(spark, workspace).collect())
    assert got == [(H(1, 23), "zero_byte"), (H(2, 0), "missing"), (H(2, 1), "no_lines")]


def test_request_outcomes(spark, workspace):
    got = {r["request_id"]: tuple(r)[1:] for r in hours.backfill_request_outcomes(spark, workspace).collect()}
    assert got == {
        1: ("missing_input", 4, 3, 2),
        2: ("invalid", None, None, None),
        3: ("ok", 1, 1, 0),
    }

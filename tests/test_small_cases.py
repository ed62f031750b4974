"""Analyses and reruns on small, hand-written rows with known answers."""

import datetime as dt
import gzip
import math

import pytest

from viewtide.jobs import hours
from viewtide.operators.parse import MalformedInputError
from viewtide.plans import analytics, backfill, blacklist_impact, hourly
from viewtide.sources.blacklist import blacklist_keys
from viewtide.streaming import arrival

DAY = dt.datetime(2019, 5, 1)
RECORDS = "hour_ts timestamp_ntz, domain string, page string, views long, response_size long"


def at(hour, day=0):
    return DAY + dt.timedelta(days=day, hours=hour)


def records(spark, *rows):
    return spark.createDataFrame([(at(h), d, p, v, 0) for h, d, p, v in rows], RECORDS)


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_trending_pages_skip_hours_without_a_predecessor(spark):
    # Hour 2 is missing, so hours 0 and 3 have nothing to grow from.
    kept = records(spark, (0, "en", "A", 5), (1, "en", "A", 9), (1, "en", "B", 4), (3, "en", "A", 90), (1, "", "", 1))
    assert rows(analytics.trending_pages(kept), "hour_ts", "domain", "page", "prev_views", "growth", "rank") == [
        (at(1), "", "", 0, 1, 1),
        (at(1), "en", "A", 5, 4, 1),
        (at(1), "en", "B", 0, 4, 2),
    ]


def test_top_page_entrants(spark):
    kept = records(spark, (0, "en", "A", 5), (0, "en", "B", 3), (1, "en", "A", 5), (1, "en", "C", 7), (3, "en", "D", 1), (0, "", "", 2))
    assert rows(analytics.top_page_entrants(kept), "hour_ts", "domain", "page", "change", "rank") == [
        (at(1), "en", "B", "left", 2),
        (at(1), "en", "C", "entered", 1),
    ]


def test_domain_hourly_change(spark):
    kept = records(spark, (0, "en", "A", 4), (1, "en", "A", 6), (1, "de", "A", 2), (3, "en", "A", 1))
    assert rows(analytics.domain_hourly_change(kept), "hour_ts", "domain", "views", "prev_views", "change") == [
        (at(1), "de", 2, 0, 2),
        (at(1), "en", 6, 4, 2),
    ]


def test_daily_totals_count_hours_pages_and_views(spark):
    kept = records(spark, (0, "en", "A", 4), (0, "en", "B", 1), (23, "en", "A", 6), (24, "en", "A", 1))
    assert rows(analytics.domain_daily_totals(kept), "day", "domain", "hours", "pages", "views") == [
        (at(0).date(), "en", 2, 2, 11),
        (at(24).date(), "en", 1, 1, 1),
    ]


def test_new_pages_per_hour(spark):
    kept = records(spark, (0, "en", "A", 1), (1, "en", "A", 1), (1, "en", "B", 1), (1, "en", "B", 2))
    assert rows(analytics.new_pages_per_hour(kept), "hour_ts", "pages", "new_pages") == [(at(0), 1, 1), (at(1), 2, 1)]


def one_hour_run(spark, root, lines, blacklist):
    keys = blacklist_keys(spark.createDataFrame([(x,) for x in blacklist], "line string"))
    name = "pageviews-20190501-000000.gz"
    dumps = spark.createDataFrame([(DAY, name, line) for line in lines], "hour_ts timestamp_ntz, file_name string, line string")
    backfill.write_reports(hourly.hourly_top_pages(dumps, keys), str(root), [DAY])


def test_a_rerun_empties_an_hour_that_has_no_rows_now(spark, tmp_path):
    one_hour_run(spark, tmp_path, ["en A 5 0"], ["xx Y"])  # stopped before the hour was recorded
    one_hour_run(spark, tmp_path, ["en A 5 0"], ["en A"])
    assert backfill.read_report_rows(spark, str(tmp_path)).count() == 0
    assert backfill.read_report_lines(spark, str(tmp_path)).count() == 0


def test_a_carriage_return_in_a_title_survives(spark, tmp_path):
    one_hour_run(spark, tmp_path, ["en B\rC 5 0"], ["xx Y"])
    assert [r["line"] for r in backfill.read_report_lines(spark, str(tmp_path)).collect()] == ["en B\rC 5 0"]


def test_a_carriage_return_after_a_count_fails_a_strict_file_run(spark, tmp_path):
    (tmp_path / "dumps").mkdir()
    with gzip.open(tmp_path / "dumps" / "pageviews-20190501-000000.gz", "wb") as dump:
        dump.write(b"en A 5 0\r\n")
    listing = spark.createDataFrame([("pageviews-20190501-000000.gz", 1, DAY)], "file_name string, size_bytes long, arrived_at timestamp_ntz")
    keys = blacklist_keys(spark.createDataFrame([("xx Y",)], "line string"))
    read = backfill.folder_line_reader(spark, str(tmp_path / "dumps"))
    with pytest.raises(MalformedInputError):
        backfill.run_backfill(
            spark, "2019-05-01:00", "2019-05-01:01", read, listing, keys, str(tmp_path / "done"), str(tmp_path / "reports")
        )


def test_a_dump_that_lands_while_staging_starts_is_reported_once(spark, tmp_path):
    landing, staging, checkpoints = (str(tmp_path / x) for x in ("landing", "staging", "checkpoints"))

    def land(hour):
        line = [(f"pageviews-20190501-{hour:02}0000.gz", "en A 5 0")]
        spark.createDataFrame(line, arrival.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    keys = blacklist_keys(spark.createDataFrame([("xx Y",)], "line string"))
    reported = []
    land(0)
    for turn in range(3):
        started = arrival.start_staging(arrival.dump_line_stream(spark, landing), staging, checkpoints)
        if turn == 0:
            land(1)
        arrival.drain(started)
        reported += arrival.report_new_hours(spark, staging, keys, str(tmp_path / "done"), str(tmp_path / "reports"))
    assert sorted(reported) == [at(0), at(1)]
    assert rows(backfill.read_report_rows(spark, str(tmp_path / "reports")), "hour_ts", "views") == [(at(0), 5), (at(1), 5)]


def test_ties_at_the_cut(spark):
    pages = [("en", "A", 9), ("en", "B", 5), ("en", "C", 5), ("en", "D", 5), ("de", "A", 2), ("de", "B", 2), ("fr", "A", 3), ("fr", "B", 2), ("fr", "C", 1)]
    kept = records(spark, *[(0, *p) for p in pages], (0, "", "", 5), (2, "en", "A", 1))
    assert rows(analytics.ties_at_cut(kept, n=2), "hour_ts", "domain", "tied_views", "tied_pages", "kept") == [(at(0), "en", 5, 3, 1)]


def test_late_and_stale_dumps(spark, tmp_path):
    landed = [(0, at(1.5)), (1, at(9)), (3, at(4.25)), (4, at(4.5))]
    files = [(f"pageviews-20190501-{h:02}0000.gz", 1, t) for h, t in landed] + [("md5sums.txt", 1, at(0)), ("pageviews-20190501-050000.gz.part", 1, at(0))]
    spark.createDataFrame(files, "file_name string, size_bytes long, arrived_at timestamp_ntz").write.parquet(f"{tmp_path}/dump_files.parquet")
    # Hour 0 was recorded twice, hour 1 before its dump came again, hour 2 never had one.
    done = [(at(0), 1, at(1)), (at(0), 2, at(2)), (at(1), 1, at(3)), (at(2), 1, at(3)), (at(3), 1, at(4.25))]
    spark.createDataFrame(done, "hour_ts timestamp_ntz, run_id long, finished_at timestamp_ntz").write.parquet(f"{tmp_path}/completed_hours.parquet")
    assert rows(hours.late_file_arrivals(spark, str(tmp_path)), "hour_ts", "lag_seconds", "out_of_order") == [
        (at(0), 1800, False),
        (at(1), 7 * 3600, True),
        (at(3), 900, False),
        (at(4), -1800, False),
    ]
    assert rows(hours.stale_completed_hours(spark, str(tmp_path)), "hour_ts", "finished_at", "arrived_at") == [(at(1), at(3), at(9))]


@pytest.mark.parametrize("broadcast", [True, False])
def test_what_the_blacklist_removes(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(blacklist_impact, "broadcast_if_small", lambda entries: entries)
    # Page A has two lines in hour 0; "de" is listed as a whole domain, which exactly matches its empty page only.
    valid = records(
        spark, (0, "en", "A", 3), (0, "en", "A", 4), (2, "en", "A", 5), (0, "en", "B", 7), (0, "de", "", 2), (0, "de", "X", 6), (0, "de", "X", 1), (0, "de", "Y", 1), (1, "fr", "A", 0)
    )
    keys = spark.createDataFrame([("en", "A"), ("en", "A"), ("de", ""), ("it", "Z")], "domain string, page string")
    assert rows(blacklist_impact.blacklist_hit_counts(valid, keys), "domain", "page", "lines", "views", "hours") == [
        ("de", "", 1, 2, 1),
        ("en", "A", 3, 12, 2),
        ("it", "Z", 0, 0, 0),
    ]
    assert rows(blacklist_impact.wildcard_exclusion_impact(valid, keys), "hour_ts", "domain", "lines", "views", "pages") == [(at(0), "de", 3, 8, 2)]
    share = blacklist_impact.blacklisted_view_share(valid, keys)
    assert rows(share, "hour_ts", "domain", "total_views", "blacklisted_views", "share") == [
        (at(0), "de", 10, 2, 0.2),
        (at(0), "en", 14, 7, 0.5),
        (at(1), "fr", 0, 0, None),
        (at(2), "en", 5, 5, 1.0),
    ]


def test_sliding_windows_count_each_hour_three_times(spark):
    kept = records(spark, (0, "en", "A", 5), (0, "en", "A", 1), (2, "en", "A", 4), (2, "en", "B", 10), (2, "", "", 9))
    found = analytics.sliding_window_top_pages(kept)
    assert rows(found, "window_start", "window_end", "domain", "page", "views", "rank") == sorted([
        (at(-2), at(1), "en", "A", 6, 1),
        (at(-1), at(2), "en", "A", 6, 1),
        (at(0), at(3), "en", "A", 10, 1),
        (at(0), at(3), "en", "B", 10, 2),
        (at(1), at(4), "en", "B", 10, 1),
        (at(1), at(4), "en", "A", 4, 2),
        (at(2), at(5), "en", "B", 10, 1),
        (at(2), at(5), "en", "A", 4, 2),
    ])

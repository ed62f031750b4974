"""The view archive, merged titles, mobile shares and refreshed reports on small rows."""

import datetime as dt

import pytest

from viewtide.plans import archive, backfill, blacklist_impact, hourly, refresh, titles
from viewtide.sources.dumps import load_hourly_dumps

DAY = dt.datetime(2019, 5, 1)
RECORDS = "hour_ts timestamp_ntz, domain string, page string, views long, response_size long"


def records(spark, *rows):
    return spark.createDataFrame([(DAY + dt.timedelta(hours=h), d, p, v, 1) for h, d, p, v in rows], RECORDS)


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize(
    ("page", "title"),
    [
        ("Caf%C3%A9", "Café"),
        ("Caf%c3%a9", "Café"),
        ("Café", "Café"),
        ("Cafe%CC%81", "Café"),
        ("100%25C3", "100%C3"),
        ("%E9té", "%E9té"),
        ("50%_A+b", "50%_A+b"),
        ("", ""),
    ],
)
def test_plain_title(page, title):
    assert titles.plain_title(page) == title


def test_spellings_of_a_title_add_up_within_a_domain(spark):
    views = records(spark, (0, "fr", "Café", 1), (1, "fr", "Caf%C3%A9", 2), (1, "fr", "Caf%C3%A9", 4), (0, "de", "Café", 8), (0, "", "", 3))
    assert rows(titles.merge_title_spellings(views)) == [("", "", 1, 3, 1), ("de", "Café", 1, 8, 1), ("fr", "Café", 2, 7, 3)]


def test_mobile_share(spark):
    views = records(
        spark, (0, "en", "A", 1), (0, "en.m", "A", 3), (0, "en.m.d", "A", 2), (0, "en.M", "A", 5), (0, "en.mx", "A", 0), (0, ".m", "", -4)
    )
    assert rows(titles.mobile_share_by_page(views)) == [
        ("", "", 0, -4, 1.0),
        ("en", "A", 1, 3, 0.75),
        ("en.M", "A", 5, 0, 0.0),
        ("en.d", "A", 0, 2, 1.0),
        ("en.mx", "A", 0, 0, None),
    ]


def test_archive_tells_quiet_hours_from_missing_ones_and_replaces_single_days(spark, tmp_path):
    path = str(tmp_path / "archive")
    archive.write_archive(archive.pack_days(records(spark, (0, "en", "A", 5), (2, "en", "B", 0), (24, "en", "A", 7))), path)
    archive.write_archive(archive.pack_days(records(spark, (25, "en", "A", 9))), path)
    found = {(str(r.day), r.page): r for r in archive.read_archive(spark, path).collect()}
    assert found["2019-05-01", "A"].hourly_views == [5, None, 0] + [None] * 21
    assert found["2019-05-01", "B"].hourly_views == [0, None, 0] + [None] * 21
    assert found["2019-05-02", "A"].hourly_views == [None, 9] + [None] * 22
    assert len(found) == 3


def test_blacklist_gaps_name_titles_listed_elsewhere(spark):
    keys = spark.createDataFrame([("de", "A"), ("fr", "A"), ("fr", "A"), ("en", "")], "domain string, page string")
    report = records(spark, (0, "en", "A", 5), (1, "en", "A", 6), (0, "en", "B", 7), (0, "xy", "", 1))
    assert rows(blacklist_impact.blacklist_gaps(report, keys)) == [("en", "A", 2, 2, 11)]


def test_stale_reports_are_redone_once_and_others_left_alone(spark, tmp_path):
    """Hour 0: its page is blacklisted since.  Hour 1: dump published anew.  Hour 2: as it was."""
    hours = [DAY + dt.timedelta(hours=h) for h in range(4)]
    name = "pageviews-{:%Y%m%d-%H}0000.gz".format
    lines = spark.createDataFrame([(name(h), f"en P{i} 5 0") for i, h in enumerate(hours)], "file_name string, line string")
    keys = lambda *pages: spark.createDataFrame([("en", p) for p in pages], "domain string, page string")
    progress, reports = str(tmp_path / "completed"), str(tmp_path / "reports")
    finished = DAY + dt.timedelta(days=1)
    done = [(h, 1, finished) for h in hours[:3]] + [(hours[0], 2, finished)]
    spark.createDataFrame(done, backfill.PROGRESS_SCHEMA).write.parquet(progress)
    backfill.write_reports(hourly.hourly_top_pages(load_hourly_dumps(lines), keys("none")), reports, hours)
    far = dt.datetime(2999, 1, 1)
    listing = [(name(h), 9, far if i == 1 else DAY) for i, h in enumerate(hours)]
    files = spark.createDataFrame(listing, "file_name string, size_bytes long, arrived_at timestamp_ntz")

    def files_of(hour):
        return {p.name for p in (tmp_path / "reports/lines" / f"hour={hour:%Y%m%d-%H}").glob("part-*")}

    before = [files_of(h) for h in hours]
    run = lambda: refresh.refresh_stale_reports(
        spark, backfill.table_line_reader(lines), files, keys("P0", "P3"), progress, reports, run_id=3
    )
    assert run() == hours[:2]
    after = [files_of(h) for h in hours]
    assert [a == b for a, b in zip(after, before, strict=True)] == [False, False, True, True]
    assert [r.page for r in backfill.read_report_rows(spark, reports).orderBy("hour_ts").collect()] == ["P1", "P2", "P3"]
    assert rows(refresh.written_records(spark, reports).select("page")) == [("P1",), ("P2",), ("P3",)]
    assert backfill.read_progress(spark, progress).where("run_id = 3").count() == 2
    assert run() == []

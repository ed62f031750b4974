"""The restartable backfill over a folder of gzip dump files."""

import gzip
import os

import pytest

from viewtide.operators.parse import MalformedInputError
from viewtide.plans import backfill as BF
from viewtide.plans import requests as R
from viewtide.sources.blacklist import blacklist_keys
from viewtide.sources.dumps import list_dump_folder

HOUR_23 = [
    "en Main_Page 100 0",
    "de Berlin 7 10",
    "en Special:Search 900 0",
    "en Apache_Spark 40 5",
    "en.m Main_Page 60 0",
    "en Apache_Spark 70 6",
    "de Special:Search 3 0",
    "",
    "fr Été 12",
    "fr Spécial:Recherche 50 0",
    "de Köln 9 1 extra",
]
ENTRIES = [
    "en Special:Search",
    "en Special:Search",
    "en -",
    "de Spezial:Suche",
    "fr Spécial:Recherche",
    "zz Never_Seen",
]
EXPECTED_23 = [
    "de Köln 9 1",
    "de Berlin 7 10",
    "de Special:Search 3 0",
    "en Apache_Spark 110 11",
    "en Main_Page 100 0",
    "en.m Main_Page 60 0",
    "fr Été 12 0",
]


def write_dump(folder, name, lines):
    with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8") as out:
        out.write("".join(line + "\n" for line in lines))


@pytest.fixture
def workspace(spark, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    write_dump(data, "pageviews-20190501-230000.gz", HOUR_23)
    write_dump(data, "pageviews-20190502-000000.gz", ["en - 5 0"])
    # Outside the range and malformed: reading it would fail the run.
    write_dump(data, "pageviews-20190502-010000.gz", ["en A bad 0"])
    return tmp_path


def run(spark, root, entries=ENTRIES, start="2019-05-01:23", end="2019-05-02:01", **kw):
    data = str(root / "data")
    keys = blacklist_keys(spark.createDataFrame([(e,) for e in entries], "line string"))
    return BF.run_backfill(
        spark,
        start,
        end,
        BF.folder_line_reader(spark, data),
        list_dump_folder(spark, data),
        keys,
        str(root / "completed"),
        str(root / "reports"),
        **kw,
    )


def report_lines(spark, root):
    rows = BF.read_report_lines(spark, str(root / "reports")).orderBy("hour", "line_no").collect()
    return [(r["hour"], r["line"]) for r in rows]


def test_golden_run_then_rerun(spark, workspace):
    outcome = run(spark, workspace)
    assert [h.strftime("%Y%m%d-%H") for h in outcome.processed] == ["20190501-23", "20190502-00"]
    assert report_lines(spark, workspace) == [("20190501-23", line) for line in EXPECTED_23]
    done = BF.completed_hours(BF.read_progress(spark, str(workspace / "completed")))
    assert done.count() == 2
    before = sorted(os.walk(workspace / "reports"))
    again = run(spark, workspace, entries=["de Köln"])
    assert again.processed == []
    assert sorted(os.walk(workspace / "reports")) == before
    assert BF.read_progress(spark, str(workspace / "completed")).count() == 2


def test_missing_dump_fails_before_writing(spark, workspace):
    os.remove(workspace / "data" / "pageviews-20190502-000000.gz")
    with pytest.raises(R.MissingInputError, match="2019/2019-05/pageviews-20190502-000000.gz"):
        run(spark, workspace)
    assert not (workspace / "reports").exists()
    assert not (workspace / "completed").exists()


def test_skip_leaves_missing_hours_pending(spark, workspace):
    os.remove(workspace / "data" / "pageviews-20190502-000000.gz")
    outcome = run(spark, workspace, on_missing="skip")
    assert [h.hour for h in outcome.processed] == [23]
    assert [h.hour for h in outcome.skipped_missing] == [0]


def test_malformed_dump_fails_and_writes_nothing(spark, workspace):
    with pytest.raises(MalformedInputError):
        run(spark, workspace, start="2019-05-02:01", end="2019-05-02:02")
    assert report_lines(spark, workspace) == []
    assert BF.read_progress(spark, str(workspace / "completed")).count() == 0


def test_invalid_range_fails(spark, workspace):
    with pytest.raises(R.InvalidRequestError):
        run(spark, workspace, start="2019-05-01:24")


def test_partly_written_hour_is_replaced(spark, workspace):
    stale = workspace / "reports" / "lines" / "hour=20190501-23"
    stale.mkdir(parents=True)
    (stale / "part-stale.txt").write_text("xx stale 1 1\n")
    run(spark, workspace)
    assert report_lines(spark, workspace) == [("20190501-23", line) for line in EXPECTED_23]


def test_command_line(spark, workspace):
    from viewtide.__main__ import main

    blacklist = workspace / "blacklist_domains_and_pages"
    blacklist.write_text("".join(e + "\n" for e in ENTRIES), encoding="utf-8")
    argv = [
        "backfill",
        "--start", "2019-05-01:23",
        "--end", "2019-05-02:01",
        "--dumps", str(workspace / "data"),
        "--blacklist", str(blacklist),
        "--output", str(workspace / "out"),
    ]
    first = main(argv, spark)
    assert len(first.processed) == 2
    lines = BF.read_report_lines(spark, str(workspace / "out" / "reports")).orderBy("hour", "line_no")
    assert [r["line"] for r in lines.collect()] == EXPECTED_23
    assert main(argv, spark).processed == []


def test_a_longer_queue_does_not_read_the_dumps_more_often(spark, workspace):
    # (start, end, match, on_missing) and what comes of it, in the order made.
    asked = [
        ("2019-05-01:24", "2019-05-02:01", None, None, "InvalidRequestError", []),
        ("2019-05-01:22", "2019-05-02:00", None, None, "MissingInputError", []),
        ("2019-05-02:00", "2019-05-02:02", None, "skip", "MalformedInputError", []),
        ("2019-05-01:22", "2019-05-02:00", "exact", "skip", "ok", [23]),
        ("2019-05-01:23", "2019-05-02:01", "domain", "fail", "ok", [0]),
        ("2019-05-01:23", "2019-05-02:01", "exact", "fail", "ok", []),
        ("2019-05-02:01", "2019-05-02:01", "exact", "fail", "ok", []),
    ]
    kind = "start_text string, end_text string, match_mode string, on_missing string, request_id long, requested_at long"
    folder, data, reads = BF.folder_line_reader(spark, str(workspace / "data")), str(workspace / "data"), []
    keys = blacklist_keys(spark.createDataFrame([(e,) for e in ENTRIES], "line string"))

    def reader(names):
        reads.append(names)
        return folder(names)

    requests = spark.createDataFrame([(*r[:4], i, i) for i, r in enumerate(asked)][::-1], kind)
    paths = str(workspace / "completed"), str(workspace / "reports")
    runs = BF.run_queue(spark, requests, reader, list_dump_folder(spark, data), keys, *paths)
    assert [(r.status, [h.hour for h in r.processed]) for r in runs] == [r[4:] for r in asked]
    assert len(reads) == 3  # for malformed lines, and once per match mode
    assert report_lines(spark, workspace) == [("20190501-23", line) for line in EXPECTED_23]
    recorded = BF.read_progress(spark, paths[0]).collect()
    assert sorted((r["run_id"], r["hour_ts"].hour) for r in recorded) == [(3, 23), (4, 0)]


def test_request_queue_reports_each_processed_hour_once(spark, sf001):
    from pyspark.sql import functions as F

    from viewtide.jobs import backfill as jobs
    from viewtide.jobs.common import load_blacklist, load_dumps
    from viewtide.plans import hourly
    from viewtide.sources import tables

    space = jobs.new_workspace(spark, sf001, "queue-test")
    runs = jobs.run_requests(spark, sf001, space)
    requests = {
        r["request_id"]: r for r in tables.read_table(spark, sf001, tables.HOUR_REQUESTS).collect()
    }
    ordered = sorted(requests.values(), key=lambda r: (r["requested_at"], r["request_id"]))
    written = BF.read_report_rows(spark, space.reports_root)
    dumps, keys = load_dumps(spark, sf001), load_blacklist(spark, sf001)
    processed_all = []
    for request, outcome in zip(ordered, runs):
        if not outcome.processed:
            continue
        processed_all += outcome.processed
        match = request["match_mode"] or "exact"
        expected = hourly.hourly_top_pages(
            dumps.where(F.col("hour_ts").isin(outcome.processed)), keys, match=match, on_malformed="drop"
        )
        got = written.where(F.col("hour_ts").isin(outcome.processed))
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert len(processed_all) == len(set(processed_all)) > 0
    progress = BF.read_progress(spark, space.progress_path)
    assert progress.where(F.col("hour_ts").isin(processed_all)).count() == len(processed_all)
    merged = jobs.merge_completed_hours(spark, sf001)
    assert merged.count() == merged.select("hour_ts").distinct().count()
    assert sorted(r["hour_ts"] for r in merged.where("newly_completed").collect()) == sorted(processed_all)


def test_single_request_runs_agree_with_their_outcomes(spark, sf001):
    from pyspark.sql import functions as F

    from viewtide.jobs import backfill as jobs
    from viewtide.jobs import hours as hour_jobs
    from viewtide.jobs.common import load_blacklist, load_dumps
    from viewtide.plans import hourly
    from viewtide.sources import tables

    outcomes = {r["request_id"]: r["status"] for r in hour_jobs.backfill_request_outcomes(spark, sf001).collect()}
    plan = hour_jobs.backfill_plan(spark, sf001)
    requests = {r["request_id"]: r for r in tables.read_table(spark, sf001, tables.HOUR_REQUESTS).collect()}
    dumps, keys = load_dumps(spark, sf001), load_blacklist(spark, sf001)
    assert "ok" in outcomes.values() and set(outcomes.values()) - {"ok"}
    for request_id, status in outcomes.items():
        got = jobs.backfill_hour_range(spark, sf001, request_id=request_id)
        if status != "ok":
            assert got.count() == 0, (request_id, status)
            continue
        to_run = [
            r["hour_ts"] for r in plan.where((F.col("request_id") == request_id) & (F.col("state") == "pending")).collect()
        ]
        match = requests[request_id]["match_mode"] or "exact"
        expected = hourly.hourly_top_pages(
            dumps.where(F.col("hour_ts").isin(to_run)), keys, match=match, on_malformed="fail"
        )
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0

"""Arrival-driven staging from raw gzip dump files."""

import gzip
import os

from viewtide.operators import parse
from viewtide.plans import backfill as BF
from viewtide.sources.blacklist import blacklist_keys
from viewtide.sources.dumps import read_dump_files, with_dump_hour
from viewtide.streaming import arrival

# Made-up dump files; the second holds a deliberately malformed line.
FILES = {
    "pageviews-20190501-230000.gz": ["en A 3 1", "en B 2 0", "de C 1 1", "en A 1 1"],
    "pageviews-20190502-000000.gz": ["en A 5 0", "en B 5.0 0", "  7 0"],
    "pageviews-20190502-010000.gz": ["fr D 4 4"],
    "md5sums.txt": ["0123abcd  pageviews-20190501-230000.gz"],
}


def land(folder, names):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        # Write beside the folder, then move into place whole.
        tmp = os.path.join(os.path.dirname(folder), "." + name)
        with gzip.open(tmp, "wt", encoding="utf-8") as out:
            out.write("".join(line + "\n" for line in FILES[name]))
        os.replace(tmp, os.path.join(folder, name))


def run_staging(spark, root):
    stream = arrival.dump_line_stream(spark, str(root / "landing"), fmt="text")
    arrival.drain(
        arrival.start_staging(stream, str(root / "staging"), str(root / "ck"))
    )


def test_text_stream_stages_each_file_once(spark, tmp_path):
    landing = str(tmp_path / "landing")
    names = sorted(FILES)
    land(landing, [names[2], names[3]])
    run_staging(spark, tmp_path)
    run_staging(spark, tmp_path)
    land(landing, [names[0], names[1]])
    run_staging(spark, tmp_path)
    staged = arrival.read_staged(spark, str(tmp_path / "staging"))
    paths = [os.path.join(landing, n) for n in names]
    batch = parse.page_view_records(
        parse.annotate_lines(with_dump_hour(read_dump_files(spark, paths))), "drop", keep=["file_name"]
    ).select(*arrival.STAGED_COLUMNS)
    assert staged.exceptAll(batch).count() == 0 and batch.exceptAll(staged).count() == 0
    assert staged.count() == 7
    quarantined = arrival.read_quarantine(spark, str(tmp_path / "staging")).collect()
    assert [(r["file_name"], r["line"], r["bad_field"]) for r in quarantined] == [
        ("pageviews-20190502-000000.gz", "en B 5.0 0", "views")
    ]


def test_reports_and_totals_follow_arrivals(spark, tmp_path):
    landing = str(tmp_path / "landing")
    keys = blacklist_keys(spark.createDataFrame([("en B",)], "line string"))
    progress, reports = str(tmp_path / "completed"), str(tmp_path / "reports")
    totals, seen = str(tmp_path / "totals"), str(tmp_path / "seen")
    # An hour completed earlier is never reported again.
    BF.record_completed(spark, progress, [BF.dt.datetime(2019, 5, 2, 1)], run_id=1)
    land(landing, ["pageviews-20190502-000000.gz", "pageviews-20190502-010000.gz"])
    run_staging(spark, tmp_path)
    first = arrival.report_new_hours(spark, str(tmp_path / "staging"), keys, progress, reports)
    arrival.refresh_domain_totals(spark, str(tmp_path / "staging"), keys, totals, seen)
    land(landing, ["pageviews-20190501-230000.gz"])  # late, for an earlier hour
    run_staging(spark, tmp_path)
    second = arrival.report_new_hours(spark, str(tmp_path / "staging"), keys, progress, reports)
    arrival.refresh_domain_totals(spark, str(tmp_path / "staging"), keys, totals, seen)
    assert [h.hour for h in first] == [0] and [h.hour for h in second] == [23]
    rows = BF.read_report_rows(spark, reports).orderBy("hour_ts", "domain", "rank").collect()
    # Hour 01 was completed earlier; the empty key and the blacklisted page are left out.
    assert [(r["hour_ts"].hour, r["domain"], r["page"], r["views"], r["rank"]) for r in rows] == [
        (23, "de", "C", 1, 1),
        (23, "en", "A", 4, 1),
        (0, "en", "A", 5, 1),
    ]
    got = arrival.read_domain_totals(spark, totals).orderBy("hour_ts", "domain").collect()
    assert [(r["hour_ts"].hour, r["domain"], r["pages"], r["lines"], r["views"]) for r in got] == [
        (23, "de", 1, 1, 1),
        (23, "en", 1, 2, 4),
        (0, "", 1, 1, 7),
        (0, "en", 1, 1, 5),
        (1, "fr", 1, 1, 4),
    ]
    assert BF.completed_hours(BF.read_progress(spark, progress)).count() == 3


def test_refreshes_read_only_new_arrivals(spark, tmp_path, monkeypatch):
    """Files staged before the last refresh are made unreadable; later refreshes don't notice."""
    monkeypatch.setitem(FILES, "md5sums.txt", [])
    for hour in range(10):
        monkeypatch.setitem(FILES, f"pageviews-20190430-{hour:02d}0000.gz", [f"en P{hour} 2 1"])
    landing, staging = str(tmp_path / "landing"), str(tmp_path / "staging")
    keys = blacklist_keys(spark.createDataFrame([("en B",)], "line string"))
    progress, reports = str(tmp_path / "completed"), str(tmp_path / "reports")
    totals, seen = str(tmp_path / "totals"), str(tmp_path / "seen")

    def refresh():
        run_staging(spark, tmp_path)
        counted = arrival.refresh_domain_totals(spark, staging, keys, totals, seen)
        return arrival.report_new_hours(spark, staging, keys, progress, reports), counted

    land(landing, [name for name in sorted(FILES) if "20190430" in name])
    assert [len(hours) for hours in refresh()] == [10, 10]
    for old in (tmp_path / "staging").glob("hour=*/arrival=*/*.parquet"):
        old.write_bytes(b"deliberately unreadable, for the test" * 10)
        (old.parent / f".{old.name}.crc").unlink(missing_ok=True)
    land(landing, ["pageviews-20190501-230000.gz"])
    assert [[h.day for h in hours] for hours in refresh()] == [[1], [1]]
    assert refresh() == ([], [])
    assert BF.read_report_rows(spark, reports).select("hour_ts").distinct().count() == 11


def test_new_arrivals_are_told_without_reading_their_lines(spark, tmp_path, monkeypatch):
    """The data of the staged files is made unreadable; only their footers are left."""
    # Made-up lines, malformed on purpose; one is longer than the texts that footers describe.
    monkeypatch.setitem(FILES, "pageviews-20190502-010000.gz", ["fr D 4.0 4", "fr E x " + "y" * 9000])
    staging, handled = str(tmp_path / "staging"), str(tmp_path / "handled")
    settings = ("spark.sql.sources.useV1SourceList", "spark.sql.parquet.aggregatePushdown")
    before = [spark.conf.get(key) for key in settings]
    assert arrival.new_arrivals(spark, staging, handled) == []
    land(str(tmp_path / "landing"), sorted(FILES))
    run_staging(spark, tmp_path)
    for file in (tmp_path / "staging").glob("hour=*/arrival=*/*.parquet"):
        data = file.read_bytes()
        footer = 8 + int.from_bytes(data[-8:-4], "little")
        file.write_bytes(data[:4] + bytes(len(data) - 4 - footer) + data[-footer:])
        (file.parent / f".{file.name}.crc").unlink(missing_ok=True)
    found = arrival.new_arrivals(spark, staging, handled)
    assert sorted((r["file_name"], r["hour_ts"], r["valid"]) for r in found) == [
        ("pageviews-20190501-230000.gz", BF.dt.datetime(2019, 5, 1, 23), True),
        ("pageviews-20190502-000000.gz", BF.dt.datetime(2019, 5, 2, 0), True),
        ("pageviews-20190502-010000.gz", BF.dt.datetime(2019, 5, 2, 1), False),
    ]
    arrival.mark_handled(spark, handled, found)
    assert arrival.new_arrivals(spark, staging, handled) == []
    assert [spark.conf.get(key) for key in settings] == before


def test_hours_of_one_landed_file_are_dealt_to_several_tasks(spark, tmp_path):
    names = [f"pageviews-20190501-{hour:02}0000.gz" for hour in range(8)]
    rows = spark.createDataFrame([(name, f"en A {i} 1") for i, name in enumerate(names)], arrival.LINE_SCHEMA)
    rows.coalesce(1).write.parquet(str(tmp_path / "landing"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stream = arrival.dump_line_stream(spark, str(tmp_path / "landing"))
        arrival.drain(arrival.start_staging(stream, str(tmp_path / "staging"), str(tmp_path / "ck")))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tasks = {file.name.split("-")[1] for file in (tmp_path / "staging").rglob("part-*.parquet")}
    assert len(tasks) > 1 and arrival.read_staged(spark, str(tmp_path / "staging")).count() == len(names)


def test_a_large_hour_is_sorted_by_several_tasks(spark, tmp_path, monkeypatch):
    # Made-up page names that hardly compress.
    lines = spark.range(40_000).selectExpr("'pageviews-20190501-230000.gz' AS file_name", "concat('en ', sha2(string(id), 256), ' 1 1') AS line")
    lines.write.parquet(str(tmp_path / "landing"))
    monkeypatch.setattr(arrival, "SORTED_TOGETHER", "256k")
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    stream = arrival.dump_line_stream(spark, str(tmp_path / "landing"))
    arrival.drain(arrival.start_staging(stream, str(tmp_path / "staging"), str(tmp_path / "ck")))
    assert arrival.read_staged(spark, str(tmp_path / "staging")).distinct().count() == 40_000
    assert len(list((tmp_path / "staging").glob("hour=20190501-23/*/*.parquet"))) > 2
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == before

"""Bursts of page views against a plain version, for several orders of arrival."""

import datetime as dt
import random

import pytest

from viewtide.streaming import arrival, bursts

START = dt.datetime(2019, 5, 1)
LINES = "file_name string, line string"
KINDS = {"least": 10, "times": 3, "span": 4}


def at(hour):
    return START + dt.timedelta(hours=hour)


def made_up_views():
    """Views by hour and page.  Hours 6 and 7 have no dump; ``late`` is new when it bursts; ``edge`` is never busy enough."""
    draw = random.Random(3)
    views = {h: {"calm": 5 + draw.randint(0, 3), "edge": 9 if h % 5 == 0 else 1} for h in range(20) if h not in (6, 7)}
    for h in (5, 8, 9, 15):
        views[h]["spiky"] = 100
    views[12]["late"] = 10
    views[13]["late"] = 40
    return views


def expected(views):
    dumped, found = sorted(views), []
    for page in sorted({p for pages in views.values() for p in pages}):
        run = []
        for h in [*dumped, None]:
            before = [views[b].get(page, 0) for b in dumped if h is not None and h - KINDS["span"] <= b < h]
            v = views.get(h, {}).get(page, 0)
            if before and v >= KINDS["least"] and v * len(before) > KINDS["times"] * sum(before):
                run.append((h, v))
            elif run:
                counts = [v for _, v in run]
                found.append(("en", page, at(run[0][0]), at(run[-1][0]), len(run), sum(counts), max(counts)))
                run = []
    return sorted(found)


def land(spark, landing, views, hours):
    name = "pageviews-{:%Y%m%d-%H}0000.gz".format
    rows = [(name(at(h)), f"en {page} {n} 1") for h in hours for page, n in views[h].items()] + [(name(at(h)), "en hidden 999 1") for h in hours]
    # A file whose only line is malformed does not make its hour a dumped one.
    rows.append((name(at(6)), "en bad 5.0 1"))
    spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(landing)


@pytest.mark.parametrize("seed", [None, 1])
def test_bursts_do_not_depend_on_the_order_of_arrival(spark, tmp_path, seed):
    views, landing, staging, root = made_up_views(), str(tmp_path / "landing"), str(tmp_path / "staging"), str(tmp_path / "bursts")
    keys = spark.createDataFrame([("en", "hidden")], "domain string, page string")
    hours = sorted(views)
    if seed:
        random.Random(seed).shuffle(hours)
    known = {}
    for part in (hours[:8], hours[8:9], hours[9:]):
        land(spark, landing, views, part)
        arrival.drain(arrival.start_staging(arrival.dump_line_stream(spark, landing), staging, str(tmp_path / "checkpoint")))
        assert set(map(at, part)) <= set(bursts.refresh_bursts(spark, staging, keys, root, **KINDS))
        known |= {h: views[h] for h in part}
        assert sorted(map(tuple, bursts.read_bursts(spark, root).collect())) == expected(known)
    assert expected(views) and bursts.refresh_bursts(spark, staging, keys, root, **KINDS) == []


def test_stored_hours_begin_with_their_most_viewed_pages(spark, tmp_path):
    views = [(at(h), "en", f"P{i}", i * 37 % 101 - 3) for h in (0, 1) for i in range(100)]
    rows = spark.createDataFrame(views, "hour_ts timestamp_ntz, domain string, page string, views long").repartition(4)
    bursts._replace_hours(rows, [at(0), at(1), at(2)], str(tmp_path / "totals"))
    files = sorted((tmp_path / "totals").glob("hour=*/*.parquet"))
    stored = [[r["views"] for r in spark.read.parquet(str(file)).collect()] for file in files]
    # The third hour has no pages, only the row that replaces it.
    assert sorted(map(len, stored)) == [1, 101, 101] and all(found == sorted(found, reverse=True) for found in stored)
    assert sorted(map(tuple, bursts._read_hours(spark, str(tmp_path / "totals"), [at(0), at(1), at(2)]).collect())) == sorted(views)

"""Subtotals, title lookups, stored sketches and related pages on small rows."""

import contextlib
import datetime as dt
import io
import math
import random
import re

import numpy as np
import pytest

from viewtide.plans import page_sketches, title_search, traffic

DAY = dt.datetime(2019, 5, 1)
RECORDS = "hour_ts timestamp_ntz, domain string, page string, views long, response_size long"


def records(spark, *rows):
    return spark.createDataFrame([(DAY + dt.timedelta(hours=h), d, p, v, 1) for h, d, p, v in rows], RECORDS)


def rows(df):
    return sorted(map(tuple, df.collect()), key=lambda row: tuple(map(str, row)))


def test_subtotals_count_a_page_once(spark):
    found = traffic.traffic_rollup(records(spark, (0, "en", "A", 1), (1, "en", "A", 2), (1, "en.m", "A", 4), (24, "", "", 8)))
    got = {(r.site, r.platform, str(r.day), r.hour_ts and r.hour_ts.hour): (r.views, r.pages) for r in found.collect()}
    assert got[None, None, "None", None] == (15, 3) and got["en", None, "None", None] == (7, 2)
    assert got["en", "desktop", "2019-05-01", None] == (3, 1) and got[None, None, "2019-05-01", 1] == (6, 2)
    assert got["", "desktop", "2019-05-02", 0] == (8, 1) and ("", "mobile", "None", None) not in got
    assert traffic.traffic_rollup(records(spark)).count() == 0


def test_suggestions_cover_shared_beginnings_only(spark):
    long = "x" * 50
    titles = {"Ada": 3, "Adam": 9, "Ä": 1, "": 5, long + "1": 2, long + "2": 2, "Bo": 0, "B": -1}
    found = title_search.title_suggestions(records(spark, *[(0, "en", t, v) for t, v in titles.items()], (0, "de", "Ada", 7)), n=1)
    assert {r.prefix for r in found.collect()} >= {"A", "Ada", "Adam"}
    found = title_search.title_suggestions(records(spark, *[(0, "en", t, v) for t, v in titles.items()], (0, "de", "Ada", 7)), n=2)
    lists = {}
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        lists.setdefault(r.prefix, []).append((r.page, r.views))
    shared = [long[:k] for k in range(1, 51)]
    assert lists == {
        **dict.fromkeys(["A", "Ad", "Ada"], [("Adam", 9), ("Ada", 3)]), "B": [("Bo", 0), ("B", -1)],
        **dict.fromkeys(shared, [(long + "1", 2), (long + "2", 2)]),
    }
    assert title_search.title_suggestions(records(spark)).count() == 0


def test_suggestions_equal_a_plain_version(spark, monkeypatch):
    """Many titles with common beginnings, in several tasks; also some without a domain, repeated ones and equal views."""
    monkeypatch.setattr(title_search, "TASK_PREFIXES", 300)
    draw = random.Random(8)
    titles = sorted({"".join(draw.choices("aé", k=draw.randint(1, 9))) + draw.choice(["", "x" * 15, "y" * 40]) + draw.choice("abc") for _ in range(400)})
    views = {(domain, t): draw.randint(-1, 9) for domain in ("en", None) for t in titles}
    groups = {}
    for (domain, t), v in views.items():
        for k in range(len(t)):
            groups.setdefault((domain, t[: k + 1]), []).append((-2 * v, t.encode(), t))
    expected = {(*key, i + 1, t, -v) for key, pages in groups.items() if len(pages) > 1 for i, (v, _, t) in enumerate(sorted(pages)[:3])}
    found = title_search.title_suggestions(records(spark, *[(h, d, t, v) for (d, t), v in views.items() for h in (0, 1)]), n=3).collect()
    assert len(expected) > 1000 and len(found) == len(expected) and set(map(tuple, found)) == expected


def test_titles_are_dealt_to_more_tasks_when_more_is_spelt_out(spark, monkeypatch):
    monkeypatch.setattr(title_search, "TASK_PREFIXES", 10)
    few, many = ([(0, "en", f"{i:04}", 1) for i in range(n)] for n in (20, 100))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        for views in (few, many):
            title_search.title_suggestions(records(spark, *views)).explain()
    # Each title has four prefixes.
    assert re.findall(r"rangepartitioning\(.*?, (\d+)\)", plan.getvalue()) == ["9", "41"]


def one_error(a, b):
    swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    shorter = lambda t: {t[:i] + t[i + 1 :] for i in range(len(t))}
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return a != b and (b in swaps or a in shorter(b) or b in shorter(a) or replaced)


def test_misspelt_titles_equal_all_pairs(spark):
    draw, titles = random.Random(5), {}
    for _ in range(1500):
        titles["".join(draw.choices("abé1", k=draw.randint(4, 7)))] = draw.choice([0, 1, 2, 5, 99, 100, 150, 700])
    base = "".join(draw.choices("abcdefgh", k=90))
    titles |= {base: 1000, base[:40] + base[41:]: 2, base[:44] + base[45] + base[44] + base[46:]: 3, base[:63] + "x": 1, base[:64]: 900, base[:30] + "?" + base[31:60] + "?": 1}
    digits = lambda t: [c for c in t if c.isdigit()]
    usable = {t: v for t, v in titles.items() if len(t) >= 5 and v >= 1}
    expected = []
    for t, v in usable.items():
        meant = [(-w, u) for u, w in usable.items() if w >= 100 * v and digits(t) == digits(u) and one_error(t, u)]
        if meant:
            expected.append(("en", t, v, min(meant)[1], -min(meant)[0]))
    found = title_search.misspelt_titles(records(spark, *[(0, "en", t, v) for t, v in titles.items()], *[(0, "de", t, 100 * v) for t, v in list(titles.items())[:20]]))
    assert len(expected) > 20 and rows(found.where("domain = 'en'")) == sorted(expected, key=lambda row: tuple(map(str, row)))


def test_only_titles_that_share_half_with_a_far_more_viewed_one_are_spelt_out(spark):
    views = {"Copenhagen": 500, "Copenhagne": 2, "Copehagen": 3, "Coopenhagen": 1, "Copenhagem": 40, "Stockholm": 900, "Gothenburg": 3, "Stock": 1}
    pages = spark.createDataFrame([(i, t, v, 7) for i, (t, v) in enumerate(views.items())], "id long, page string, views long, kind long")
    # Copenhagem has too many views itself, but shares its half with a rarer title too.
    assert {r.page for r in title_search._likely(pages, 100).collect()} == {"Copenhagen", "Copenhagne", "Copehagen", "Coopenhagen", "Copenhagem"}


def test_sketches_answer_ranges_and_are_replaced_by_the_hour(spark, tmp_path):
    path = str(tmp_path / "sketches")
    write = lambda *views: page_sketches.write_sketches(page_sketches.sketch_pages(records(spark, *views)), path)
    write(*[(h, "en", f"P{i}", 1) for h in range(3) for i in range(h, 200 + h)], (0, "de", "", 1))
    write(*[(1, "en", f"Q{i}", 1) for i in range(50)])
    asked = spark.createDataFrame([(1, DAY), (1, DAY + dt.timedelta(hours=2)), (2, DAY + dt.timedelta(hours=1)), (3, DAY + dt.timedelta(hours=9))], "request_id long, hour_ts timestamp_ntz")
    found = {(r.request_id, r.domain): r.approx_pages for r in page_sketches.distinct_pages(asked, page_sketches.read_sketches(spark, path)).collect()}
    assert found == {(1, "en"): pytest.approx(202, rel=0.02), (1, "de"): 1, (2, "en"): pytest.approx(50, rel=0.02)}

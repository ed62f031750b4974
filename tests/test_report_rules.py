"""Blacklist matching, summing and ranking rules of the hourly report."""

import pytest
from pyspark.sql import functions as F

from helpers import dump_lines_df
from viewtide.operators.blacklist import exclude_blacklisted
from viewtide.plans import hourly
from viewtide.sources.blacklist import blacklist_keys
from viewtide.sources.dumps import with_dump_hour

ENTRIES = ["en Aa", "en .mX", "de"]

# (domain, page, kept in exact mode, kept in domain mode)
KEYS = [
    ("en", "Aa", False, False),
    ("en", "aa", True, True),
    ("fr", "Aa", True, True),
    ("de", "Berlin", True, False),
    ("de", "", False, False),
    ("de.m", "Berlin", True, True),
    ("en.m", "X", True, True),
    ("en", "BB", True, True),
]


@pytest.mark.parametrize("match,column", [("exact", 2), ("domain", 3)])
def test_blacklist_modes(spark, match, column):
    records = spark.createDataFrame(
        [(k[0], k[1], 1, 1) for k in KEYS], "domain string, page string, views bigint, response_size bigint"
    )
    keys = blacklist_keys(spark.createDataFrame([(e,) for e in ENTRIES], "line string"))
    kept = {(r["domain"], r["page"]) for r in exclude_blacklisted(records, keys, match).collect()}
    assert kept == {(k[0], k[1]) for k in KEYS if k[column]}


def test_blacklist_reads_two_fields_only(spark):
    lines = ["ra Portal:Index 12 x", "iq.voy\tSpecial:Lookup", "be ", "", "xy"]
    keys = blacklist_keys(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert sorted(tuple(r) for r in keys.collect()) == sorted(
        [("ra", "Portal:Index"), ("iq.voy\tSpecial:Lookup", ""), ("be", ""), ("", ""), ("xy", "")]
    )


def report(spark, lines, entries=(), n=25):
    dumps = with_dump_hour(dump_lines_df(spark, lines))
    keys = blacklist_keys(spark.createDataFrame([(e,) for e in entries], "line string"))
    rows = hourly.hourly_top_pages(dumps, keys, n=n, on_malformed="fail").orderBy("domain", "rank")
    return [(r["domain"], r["page"], r["views"], r["rank"]) for r in rows.collect()]


def pages(prefix="P", views=None):
    views = views or list(range(1, 31))
    return [f"en {prefix}{i:02d} {v} 0" for i, v in enumerate(views, start=1)]


def test_top_25_by_views(spark):
    got = report(spark, pages())
    assert [p for _, p, _, _ in got] == [f"P{i:02d}" for i in range(30, 5, -1)]
    assert [r for *_, r in got] == list(range(1, 26))


def test_ties_broken_by_page(spark):
    got = report(spark, pages(views=[5] * 30))
    assert [p for _, p, _, _ in got] == [f"P{i:02d}" for i in range(1, 26)]


def test_exclusion_precedes_the_cut(spark):
    got = report(spark, pages(), entries=["en P30"])
    assert [p for _, p, _, _ in got] == [f"P{i:02d}" for i in range(29, 4, -1)]


def test_summing_precedes_the_cut(spark):
    got = report(spark, pages() + ["en P01 100 0"])
    assert got[0] == ("en", "P01", 101, 1)


def test_sums_are_64_bit(spark):
    got = report(spark, ["en A 2000000000 0", "en A 2000000000 0"])
    assert got == [("en", "A", 4000000000, 1)]


def test_one_key_in_two_hours_gives_two_rows(spark):
    lines = spark.createDataFrame(
        [("pageviews-20190501-230000.gz", "en A 1 0"), ("pageviews-20190502-000000.gz", "en A 1 0")],
        "file_name string, line string",
    )
    keys = blacklist_keys(spark.createDataFrame([], "line string"))
    assert hourly.hourly_top_pages(with_dump_hour(lines), keys).count() == 2


def test_empty_key_takes_a_place_then_leaves_a_gap(spark):
    lines = [f" P{i:02d} {i} 0" for i in range(1, 26)] + ["  99 0"]
    got = report(spark, lines)
    assert len(got) == 24
    assert [r for *_, r in got] == list(range(2, 26))


def test_golden_hour(spark):
    # A made-up hour of dump lines and blacklist entries.
    lines = [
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
    entries = [
        "en Special:Search",
        "en Special:Search",
        "en -",
        "de Spezial:Suche",
        "fr Spécial:Recherche",
        "zz Never_Seen",
    ]
    dumps = with_dump_hour(dump_lines_df(spark, lines))
    keys = blacklist_keys(spark.createDataFrame([(e,) for e in entries], "line string"))
    rows = hourly.hourly_top_pages(dumps, keys).orderBy("domain", "rank").collect()
    rendered = [f"{r['domain']} {r['page']} {r['views']} {r['response_size']}" for r in rows]
    assert rendered == [
        "de Köln 9 1",
        "de Berlin 7 10",
        "de Special:Search 3 0",
        "en Apache_Spark 110 11",
        "en Main_Page 100 0",
        "en.m Main_Page 60 0",
        "fr Été 12 0",
    ]


def test_domain_order_is_byte_order(spark):
    from viewtide.operators.ranking import order_report

    got = report(spark, ["ra A 1 0", "Ra A 1 0", "ra.m A 1 0", "rb A 1 0"])
    df = spark.createDataFrame(
        [("2019-05-01 23:00:00",) + g for g in got],
        "h string, domain string, page string, views bigint, rank int",
    ).withColumn("hour_ts", F.to_timestamp_ntz("h"))
    ordered = order_report(df).orderBy("line_no").collect()
    assert [r["domain"] for r in ordered] == ["Ra", "ra", "ra.m", "rb"]


def test_all_or_nothing_gate(spark):
    good = with_dump_hour(dump_lines_df(spark, ["en A 1 0", "en B 2 0"]))
    bad = with_dump_hour(dump_lines_df(spark, ["en A 1 0", "en B 2.5 0"]))  # made-up bad count
    assert hourly.unless_malformed(good, good).count() == 2
    assert hourly.unless_malformed(bad, bad).count() == 0


def test_strict_report_fails_on_a_blacklisted_malformed_line(spark):
    # Made-up lines: the malformed one is also blacklisted.
    dumps = with_dump_hour(dump_lines_df(spark, ["en A 1 0", "en Bad 5.0 0"]))
    keys = blacklist_keys(spark.createDataFrame([("en Bad",)], "line string"))
    with pytest.raises(Exception, match="malformed count"):
        hourly.hourly_top_pages(dumps, keys, on_malformed="fail").collect()
    kept = hourly.hourly_top_pages(dumps, keys, on_malformed="drop").collect()
    assert [(r["page"], r["views"]) for r in kept] == [("A", 1)]

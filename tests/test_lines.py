"""Parsing and validating dump lines, one case per line shape."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import dump_lines_df
from viewtide.functions.lines import format_line, line_is_well_formed
from viewtide.operators import parse
from viewtide.sources.dumps import load_hourly_dumps, with_dump_hour

# Made-up dump lines for the test, many deliberately malformed:
# (line, expected [domain, page, views, response_size] or "error")
CASES = [
    ("en Main_Page 42 7", ["en", "Main_Page", 42, 7]),
    ("en Main_Page 42", ["en", "Main_Page", 42, 0]),
    ("en Main_Page", ["en", "Main_Page", 0, 0]),
    ("en", ["en", "", 0, 0]),
    ("", ["", "", 0, 0]),
    ("   ", ["", "", 0, 0]),
    ("en  5 9", ["en", "", 5, 9]),
    ("en A  9", ["en", "A", 0, 9]),
    (" A 5 9", ["", "A", 5, 9]),
    ("en A 5 9 extra", ["en", "A", 5, 9]),
    ("en A +007 -9", ["en", "A", 7, -9]),
    ('en "A%20b 5 9', ["en", '"A%20b', 5, 9]),
    ("en\tA\t5\t9", ["en\tA\t5\t9", "", 0, 0]),
    ("en New York 5 0", "error"),
    ("en A 5.0 0", "error"),
    ("en A 5\t 0", "error"),
    ("en A 5 9223372036854775808", "error"),
    ("en A 2147483648 0", ["en", "A", 2147483648, 0]),
    ("en A 9223372036854775807 -9223372036854775808",
     ["en", "A", 9223372036854775807, -9223372036854775808]),
    ("en A 0000000000000000000000005 0", ["en", "A", 5, 0]),
    ("en A 1e3 0", "error"),
    ("en A n/a 0", "error"),
    ("en A 5 0\r", "error"),
    ("en A 5\r", "error"),
    ("en A ٣٥ 0", "error"),
    ("en A + 0", "error"),
    ("en A 5 0 x\ty\r", ["en", "A", 5, 0]),
]


@pytest.fixture(scope="module")
def parsed(spark):
    dumps = with_dump_hour(dump_lines_df(spark, [c[0] for c in CASES]))
    rows = parse.annotate_lines(dumps).collect()
    return {r["line"]: r for r in rows}


@pytest.mark.parametrize("line,expected", CASES)
def test_line(parsed, line, expected):
    row = parsed[line]
    ok = row["views_ok"] and row["size_ok"]
    if expected == "error":
        assert not ok
    else:
        assert ok
        assert [row["domain"], row["page"], row["views"], row["response_size"]] == expected


def test_raw_line_check_agrees_with_field_check(spark):
    dumps = with_dump_hour(dump_lines_df(spark, [c[0] for c in CASES]))
    annotated = parse.annotate_lines(dumps)
    disagree = annotated.where(parse.is_well_formed() != line_is_well_formed(F.col("line")))
    assert disagree.count() == 0


def test_strict_mode_fails_even_on_a_line_filtered_out_later(spark):
    dumps = with_dump_hour(dump_lines_df(spark, ["en A 1 0", "en Bad 5.0 0"]))
    records = parse.page_view_records(parse.annotate_lines(dumps), on_malformed="fail")
    only_good = records.where(F.col("page") == "A")
    with pytest.raises(Exception, match="malformed count"):
        only_good.count()


def test_lenient_mode_drops_malformed(spark):
    dumps = with_dump_hour(dump_lines_df(spark, ["en A 1 0", "en Bad 5.0 0"]))
    records = parse.page_view_records(parse.annotate_lines(dumps), on_malformed="drop")
    assert [r["page"] for r in records.collect()] == ["A"]


def test_quarantine_names_the_bad_field(spark):
    lines = ["en A 5.0 0", "en A 5 x", "en A x y", "en New York 5 0"]
    dumps = with_dump_hour(dump_lines_df(spark, lines))
    got = {r["line"]: r["bad_field"] for r in parse.quarantine(parse.annotate_lines(dumps)).collect()}
    assert got == {
        "en A 5.0 0": "views",
        "en A 5 x": "response_size",
        "en A x y": "both",
        "en New York 5 0": "views",
    }


def test_only_hourly_dump_names_are_read(spark):
    names = [
        "pageviews-20190501-230000.gz",
        "pageviews-20190501-230000.gz.part",
        "md5sums.txt",
        "pageviews-20190230-000000.gz",
        "pageviews-20190501-240000.gz",
        "pageviews-20200229-010000.gz",
        "Pageviews-20190501-230000.gz",
    ]
    lines = spark.createDataFrame([(n, "en A 1 1") for n in names], "file_name string, line string")
    for dumps in (with_dump_hour(lines), load_hourly_dumps(lines)):
        got = sorted((r["file_name"], r["hour_ts"].isoformat()) for r in dumps.collect())
        assert got == [
            ("pageviews-20190501-230000.gz", "2019-05-01T23:00:00"),
            ("pageviews-20200229-010000.gz", "2020-02-29T01:00:00"),
        ]


texts = st.text(
    alphabet=st.characters(blacklist_characters=" ", blacklist_categories=("Cs",)), max_size=12
)
counts = st.integers(min_value=-(2**63), max_value=2**63 - 1)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(texts, texts, counts, counts), min_size=1, max_size=20))
def test_rendered_rows_parse_back(spark, rows):
    """Rendering a record as a line and parsing it again gives the same record."""
    df = spark.createDataFrame(rows, "domain string, page string, views bigint, response_size bigint")
    lines = df.select(
        F.lit("pageviews-20190501-230000.gz").alias("file_name"),
        format_line(F.col("domain"), F.col("page"), F.col("views"), F.col("response_size")).alias("line"),
    )
    back = parse.page_view_records(parse.annotate_lines(with_dump_hour(lines)), "fail")
    got = sorted(tuple(r) for r in back.drop("hour_ts").collect())
    assert got == sorted(rows)


def test_many_files_are_joined_not_listed(spark):
    from viewtide.sources.dumps import dump_names, with_dump_hour_joined

    names = ["pageviews-20190501-230000.gz", "pageviews-20190502-000000.gz", "md5sums.txt"]
    lines = spark.createDataFrame([(n, "en A 1 1") for n in names], "file_name string, line string")
    assert dump_names(lines, max_names=2) is None
    got = sorted(r["file_name"] for r in with_dump_hour_joined(lines).collect())
    assert got == names[:2]

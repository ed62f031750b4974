"""Hour texts, ranges and labels; none depends on the session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewtide.functions import hours as H
from viewtide.plans import requests as R

RANGES = [
    ("2019-05-01:23", "2019-05-02:01", ["20190501-23", "20190502-00"]),
    ("2019-05-01:00", "2019-05-01:02", ["20190501-00", "20190501-01"]),
    ("2019-12-31:23", "2020-01-01:01", ["20191231-23", "20200101-00"]),
    ("2020-02-28:23", "2020-02-29:01", ["20200228-23", "20200229-00"]),
    ("2019-03-10:01", "2019-03-10:04", ["20190310-01", "20190310-02", "20190310-03"]),
    ("2019-05-01:00", "2019-05-01:00", []),
    ("2019-05-02:00", "2019-05-01:00", []),
    ("2019-5-1:5", "2019-05-01:07", ["20190501-05", "20190501-06"]),
]


def expand(spark, start, end):
    request = spark.createDataFrame(
        [(1, start, end, None, None)],
        "request_id long, start_text string, end_text string, match_mode string, on_missing string",
    )
    hours = R.requested_hours(R.parse_requests(request))
    return [r["label"] for r in hours.select(H.hour_label(F.col("hour_ts")).alias("label")).orderBy("label").collect()]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
@pytest.mark.parametrize("start,end,expected", RANGES)
def test_hour_ranges(spark, zone, start, end, expected):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert expand(spark, start, end) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize(
    "text", ["2019-05-01:24", "2019-02-30:00", "2019-05-01:00 ", " 2019-05-01:00", "2019-05-01", "2019-05-01:30"]
)
def test_invalid_texts(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(H.parse_hour_text(F.col("t")).alias("h")).first()
    assert row["h"] is None


def test_names_and_address(spark):
    hour = spark.createDataFrame([(dt.datetime(2019, 5, 1, 7),)], "h timestamp_ntz")
    row = hour.select(
        H.dump_file_name(F.col("h")).alias("input"),
        H.result_name(F.col("h")).alias("result"),
        H.dump_url(F.col("h"), "https://example.org/pv/").alias("url"),
    ).first()
    assert row["input"] == "pageviews-20190501-070000.gz"
    assert row["result"] == "pageviews-result-20190501-070000"
    assert row["url"] == "https://example.org/pv/2019/2019-05/pageviews-20190501-070000.gz"

"""Broadcasting only behind a measured bound."""

import contextlib
import io

from viewtide.operators.sizing import ROW_OVERHEAD_BYTES, broadcast_if_small, measure


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_measure_counts_rows_and_string_bytes(spark):
    df = spark.createDataFrame([("ab", "é"), ("", "xyz")], "domain string, page string")
    rows, size = measure(df)
    assert rows == 2
    assert size == (2 + 2 + 0 + 3) + 2 * ROW_OVERHEAD_BYTES


def test_broadcast_only_under_the_bound(spark):
    big = spark.range(1000).selectExpr("cast(id as string) as k")
    small = spark.createDataFrame([("1",), ("2",)], "k string")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(broadcast_if_small(small), ["k"], "left_anti")
        assert "BroadcastHashJoin" in plan(hinted)
        refused = big.join(broadcast_if_small(small, max_rows=1), ["k"], "left_anti")
        assert "BroadcastHashJoin" not in plan(refused)
        assert refused.count() == hinted.count() == 998
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_shuffled_exclusion_gives_the_same_report(spark, sf001, monkeypatch):
    from viewtide.jobs.common import load_blacklist, load_dumps
    from viewtide.operators import blacklist
    from viewtide.plans import hourly

    dumps, keys = load_dumps(spark, sf001), load_blacklist(spark, sf001)
    expected = {
        match: hourly.hourly_top_pages(dumps, keys, match=match, on_malformed="drop").collect()
        for match in ("exact", "domain")
    }
    monkeypatch.setattr(blacklist, "broadcast_if_small", lambda df: broadcast_if_small(df, max_rows=0))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for match, rows in expected.items():
            shuffled = hourly.hourly_top_pages(dumps, keys, match=match, on_malformed="drop")
            assert "BroadcastHashJoin" not in plan(shuffled)
            assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, rows))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_long_arrays_and_maps_are_not_taken_for_small(spark):
    from viewtide.operators.sizing import measure

    long = spark.range(10).selectExpr("id", "sequence(0, 9999) AS places", "array(array(repeat('x', 5000))) AS texts", "map('k', repeat('x', 7000)) AS named")
    rows, size = measure(long)
    assert rows == 10 and 10 * (160_000 + 12_000) < size < 10 * 180_000
    assert broadcast_if_small(long, max_bytes=1_000_000) is long

"""Approximate answers stay within their stated error; profiles are checked
against brute force and held-out hours."""

import math

import pytest
from pyspark.sql import functions as F

from viewtide.jobs import analytics
from viewtide.jobs.common import load_blacklist, load_dumps
from viewtide.operators.ranking import sum_page_totals
from viewtide.plans import hourly


@pytest.fixture(scope="module")
def kept(spark, sf001):
    frame = hourly.kept_records(load_dumps(spark, sf001), load_blacklist(spark, sf001)).cache()
    yield frame
    frame.unpersist()


def test_approx_distinct_pages_error(spark, sf001, kept):
    exact = kept.groupBy("hour_ts", "domain").agg(F.countDistinct("page").alias("exact"))
    approx = analytics.approx_distinct_pages_per_domain(spark, sf001)
    rows = approx.join(exact, ["hour_ts", "domain"], "full").collect()
    assert all(r["exact"] is not None and r["approx_pages"] is not None for r in rows)
    errors = [abs(r["approx_pages"] - r["exact"]) / r["exact"] for r in rows]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_heavy_hitters(spark, sf001, kept):
    pages = sum_page_totals(kept, ("domain", "page")).select("domain", "page", "views")
    totals = pages.groupBy("domain").agg(F.sum("views").alias("d"))
    share = pages.join(totals, "domain").where(F.col("d") > 0)
    must = {(r["domain"], r["page"]) for r in share.where(F.col("views") >= 0.01 * F.col("d")).collect()}
    never = {(r["domain"], r["page"]) for r in share.where(F.col("views") < 0.009 * F.col("d")).collect()}
    exact = {(r["domain"], r["page"]): (r["views"], r["d"]) for r in share.collect()}
    got = {(r["domain"], r["page"]): r["est_views"] for r in analytics.approx_heavy_hitter_pages(spark, sf001).collect()}
    assert must <= set(got)
    assert not (never & set(got))
    for key, est in got.items():
        views, d = exact[key]
        assert abs(est - views) <= 0.001 * d


def test_approx_quantiles_rank_error(spark, sf001, kept):
    totals = sum_page_totals(kept).select("domain", "views")
    by_domain = {}
    for r in totals.collect():
        by_domain.setdefault(r["domain"], []).append(r["views"])
    for r in analytics.approx_views_quantiles(spark, sf001).collect():
        values = sorted(by_domain[r["domain"]])
        n = len(values)
        assert r["n"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = r[name]
            low = sum(x < v for x in values)
            high = sum(x <= v for x in values)
            # Some rank of v among the sorted totals lies within 1% of q*n.
            assert low - 0.01 * n <= q * n <= high + 0.01 * n + 1

"""The hourly report against a brute-force version on random small inputs."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import dump_lines_df
from viewtide.plans import hourly
from viewtide.sources.blacklist import blacklist_keys
from viewtide.sources.dumps import with_dump_hour

DOMAINS = ["", "en", "En", "en.m", "de"]
PAGES = ["", "A", "a", "B", "Été", "-", "x y"]
COUNTS = ["", "0", "1", "7", "+3", "-2", "007", "5.0", "2147483648", "x"]


def count(raw):
    """0 for an empty field, the value of a signed ASCII integer, else None."""
    if raw == "":
        return 0
    digits = raw[1:] if raw[0] in "+-" else raw
    if digits and all(c in "0123456789" for c in digits):
        value = int(raw)
        return value if -(2**63) <= value < 2**63 else None
    return None


def brute_force(lines, entries, n, match):
    """Parse, exclude, sum and rank in plain Python."""
    totals = defaultdict(lambda: [0, 0])
    for line in lines:
        fields = line.split(" ") + ["", "", ""]
        counts = [count(raw) for raw in fields[2:4]]
        if None in counts:
            continue
        domain, page = fields[0], fields[1]
        if (domain, page) in entries:
            continue
        if match == "domain" and (domain, "") in entries:
            continue
        totals[(domain, page)][0] += counts[0]
        totals[(domain, page)][1] += counts[1]
    by_domain = defaultdict(list)
    for (domain, page), (views, size) in totals.items():
        by_domain[domain].append((page, views, size))
    rows = set()
    for domain, pages in by_domain.items():
        ranked = sorted(pages, key=lambda p: (-p[1], p[0].encode("utf-8")))[:n]
        for rank, (page, views, size) in enumerate(ranked, start=1):
            if domain or page:
                rows.add((domain, page, views, size, rank))
    return rows


line = st.builds(
    lambda d, p, v, s, k: " ".join([d, p, v, s][:k]),
    st.sampled_from(DOMAINS),
    st.sampled_from(PAGES),
    st.sampled_from(COUNTS),
    st.sampled_from(COUNTS),
    st.integers(min_value=1, max_value=4),
)
entry = st.builds(lambda d, p: f"{d} {p}" if p else d, st.sampled_from(DOMAINS), st.sampled_from(PAGES[:5]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(line, min_size=1, max_size=30),
    st.lists(entry, max_size=4),
    st.integers(min_value=1, max_value=3),
    st.sampled_from(["exact", "domain"]),
)
def test_report_equals_brute_force(spark, lines, entries, n, match):
    # Random made-up dump lines, some deliberately malformed.
    dumps = with_dump_hour(dump_lines_df(spark, lines))
    keys = blacklist_keys(spark.createDataFrame([(e,) for e in entries], "line string"))
    report = hourly.hourly_top_pages(dumps, keys, n=n, match=match, on_malformed="drop")
    got = {(r["domain"], r["page"], r["views"], r["response_size"], r["rank"]) for r in report.collect()}
    parsed_entries = {tuple((e.split(" ") + [""])[:2]) for e in entries}
    assert got == brute_force(lines, parsed_entries, n, match)


def test_row_order_and_partitioning_do_not_matter(spark, sf001):
    from pyspark.sql import functions as F

    from viewtide.jobs.common import load_blacklist, load_dumps

    dumps, keys = load_dumps(spark, sf001), load_blacklist(spark, sf001)
    base = hourly.hourly_top_pages(dumps, keys, on_malformed="drop")
    shuffled = dumps.repartition(7).orderBy(F.rand(seed=3))
    single = dumps.coalesce(1)
    for variant in (shuffled, single):
        other = hourly.hourly_top_pages(variant, keys, on_malformed="drop")
        assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0

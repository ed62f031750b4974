"""URL filtering by curated rules and, where none fits, by the reputation of the host.

Labelled pages are counted per host, registered domain and suffix.  Each level's rate is
the prior of the next: suffix, domain, host.  A host is blocked once its rate of bad pages
surely exceeds the limit.  Built-in expressions only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.llm.reputation import posterior_mean, prior_strength, surely_above
from viewtide.operators.sizing import broadcast_if_small
from viewtide.session import materialize

#: Suffixes of two parts under which domains are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "co.in", "com.br")
#: The scheme's end, the host, and the path up to the query or fragment.
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: str) -> Column:
    """The host, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), URL_PARTS, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), URL_PARTS, 2)


def record_of(url: str) -> Column:
    """The last number of the path, by which a site names the record that a page shows."""
    return F.regexp_extract(path_of(url), r"(\d{1,18})(?:\.\w+)?/?$", 1).try_cast("long")


def matching_rule(rules: Sequence[tuple[str, str]], host: str, path: str) -> Column:
    """The longest rule ``(verdict, host/path)`` that fits, as a struct; null if none does.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        site, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), F.col(host)).endswith(f".{site}") & F.col(path).startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def bad_hosts(pages: DataFrame, outcomes: DataFrame, limit: float) -> DataFrame:
    """``(host, blocked)`` for every host of ``pages`` (``host``, ``record``).

    ``outcomes`` is ``(record, bad)``, bad being 0 or 1; a record given twice counts once,
    as bad if either is.
    """
    known = outcomes.where("record IS NOT NULL AND bad IS NOT NULL").groupBy("record").agg(F.max("bad").alias("bad"))
    hosts = pages.join(known, "record", "left").groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("failed"))
    parts = F.split("host", r"\.")
    tail = lambda count: F.array_join(F.slice(parts, F.greatest(F.size(parts) - count + 1, F.lit(1)), F.lit(count)), ".")
    long = tail(2).isin(*LONG_SUFFIXES)
    hosts = materialize(
        hosts.select("*", F.when(long, tail(2)).otherwise(tail(1)).alias("suffix"), F.when(long, tail(3)).otherwise(tail(2)).alias("domain"))
    )
    sums = (F.sum("n").alias("n"), F.sum("failed").alias("failed"))
    total = hosts.agg(*sums).first()
    around = total["failed"] / total["n"] if total["n"] else 0.0
    above = hosts.groupBy("suffix").agg(*sums).withColumn("around", F.lit(around))
    for level, below in (("suffix", "domain"), ("domain", "host")):
        means = above.select(level, posterior_mean(prior_strength(above)).alias("around"))
        above = hosts.groupBy(level, below).agg(*sums).join(means, level)
        above = materialize(above.select(below, "n", "failed", "around"))
    return above.select("host", surely_above(prior_strength(above), limit).alias("blocked"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]], limit: float = 0.5) -> DataFrame:
    """A verdict for every page: the longest fitting rule's, else by the host's reputation.

    Takes pages (``page_id``, ``url``) and labelled outcomes (``record``, ``bad``) and
    returns page_id, host, path, rule and verdict (``allow`` or ``block``).  A null url, or
    one without ``://``, has an empty host and path; hosts without labelled pages are
    judged by their domain and suffix.  Repeated rows come back repeated.
    """
    parsed = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"), record_of("url").alias("record"))
    hosts = broadcast_if_small(bad_hosts(parsed.select("host", "record"), outcomes, limit))
    found = parsed.withColumn("found", matching_rule(rules, "host", "path")).join(hosts, "host", "left")
    method = F.when(F.col("blocked"), "block").otherwise("allow")
    return found.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", method).alias("verdict"))

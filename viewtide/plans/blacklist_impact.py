"""What the blacklist removes: per entry, per domain and hour, and key-name clashes.

These analyses take *valid* records before exclusion plus the blacklist
entries.  Lines meet the entries where these can be broadcast, so only hits are
shuffled.  More entries than that are joined with sums per page and hour, so
the lines of a popular page are combined inside each task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtide.functions.lines import page_key_name
from viewtide.operators.blacklist import distinct_blacklist
from viewtide.operators.sizing import broadcast_if_small


def _per_page(counted: DataFrame) -> DataFrame:
    """``lines`` and ``views`` summed per page and hour."""
    sums = [F.sum(name).cast("bigint").alias(name) for name in ("lines", "views")]
    return counted.groupBy("hour_ts", "domain", "page").agg(*sums)


def _looked_up(records: DataFrame, entries: DataFrame, how: str) -> DataFrame:
    """``records``, with a count of ``lines``, joined with entries on ``(domain, page)``."""
    counted = records.select("hour_ts", "domain", "page", "views", F.lit(1).alias("lines"))
    side = broadcast_if_small(entries)
    if side is entries:
        counted = _per_page(counted)
    return counted.join(side, ["domain", "page"], how)


def blacklist_hit_counts(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Per distinct entry (exact mode): lines and views it removes, and hours hit."""
    entries = distinct_blacklist(keys)
    per_key = _per_page(_looked_up(records, entries, "left_semi")).groupBy("domain", "page").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("views").cast("bigint").alias("views"),
        F.count(F.lit(1)).cast("int").alias("hours"),
    )
    return entries.join(per_key, ["domain", "page"], "left").select(
        "domain",
        "page",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("views"), F.lit(0)).cast("bigint").alias("views"),
        F.coalesce(F.col("hours"), F.lit(0)).cast("int").alias("hours"),
    )


def wildcard_exclusion_impact(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Per domain and hour: lines removed by whole-domain entries but not by exact ones."""
    exact = _looked_up(records, distinct_blacklist(keys), "left_anti")
    whole = broadcast_if_small(keys.where(F.col("page") == "").select("domain").distinct())
    per_page = _per_page(exact.join(whole, ["domain"], "left_semi"))
    return per_page.groupBy("hour_ts", "domain").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("views").cast("bigint").alias("views"),
        F.count(F.lit(1)).alias("pages"),
    )


def blacklisted_view_share(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Per domain and hour: all valid views, blacklisted views and their share."""
    entries = distinct_blacklist(keys).withColumn("blacklisted", F.lit(True))
    flagged = _looked_up(records, entries, "left")
    totals = flagged.groupBy("hour_ts", "domain").agg(
        F.sum("views").cast("bigint").alias("total_views"),
        F.coalesce(F.sum(F.when(F.col("blacklisted"), F.col("views"))), F.lit(0))
        .cast("bigint")
        .alias("blacklisted_views"),
    )
    return totals.withColumn(
        "share",
        F.when(
            F.col("total_views") != 0, F.col("blacklisted_views") / F.col("total_views")
        ).cast("double"),
    )


def page_key_name_collisions(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Distinct keys whose concatenated names are shared with another key."""
    all_keys = (
        records.select("domain", "page").unionByName(keys.select("domain", "page")).distinct()
    )
    named = all_keys.withColumn("name", page_key_name(F.col("domain"), F.col("page")))
    shared = named.withColumn("keys", F.count(F.lit(1)).over(Window.partitionBy("name")).cast("int"))
    return shared.where(F.col("keys") > 1).select("name", "domain", "page", "keys")


def blacklist_gaps(report: DataFrame, keys: DataFrame) -> DataFrame:
    """Reported pages whose title is blacklisted for other domains but not for their own.

    Per ``(domain, page)``: the number of domains that list the title, the hours in which
    the page is reported, and its views there.  Entries without a page say nothing about
    titles and are left out.
    """
    listed = distinct_blacklist(keys).where(F.col("page") != "").groupBy("page")
    listed = listed.agg(F.count(F.lit(1)).alias("listed_domains"))
    reported = report.groupBy("domain", "page").agg(
        F.count(F.lit(1)).cast("int").alias("hours"), F.sum("views").alias("views")
    )
    return reported.join(broadcast_if_small(listed), ["page"]).select(
        "domain", "page", "listed_domains", "hours", "views"
    )

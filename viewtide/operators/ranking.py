"""Summing and grouped top-k ranking.

``sum_page_totals`` is a hash aggregate with a map-side partial step, so a hot
key is combined inside each task before the shuffle.  ``top_k`` uses
``row_number`` over a window partitioned by the group and ordered by views
descending, then the key ascending (byte order of UTF-8 text); filtering on
the row number lets Spark insert a partial group limit before the shuffle, so
even a huge group sends at most ``k`` rows per task to the final ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_PAGES = 25


def sum_page_totals(
    records: DataFrame, keys: Sequence[str] = ("hour_ts", "domain", "page"), with_lines: bool = False
) -> DataFrame:
    """64-bit sums of ``views`` and ``response_size`` per key."""
    aggs = [
        F.sum("views").cast("bigint").alias("views"),
        F.sum("response_size").cast("bigint").alias("response_size"),
    ]
    if with_lines:
        aggs.append(F.count(F.lit(1)).alias("lines"))
    return records.groupBy(*keys).agg(*aggs)


def top_k(
    totals: DataFrame,
    group: Sequence[str],
    k: int,
    order_key: str = "page",
    measure: str = "views",
    rank_name: str = "rank",
) -> DataFrame:
    """At most ``k`` rows per group by ``measure`` descending, ties by ``order_key``.

    Ties never widen the cut: the rank is a row number from 1.
    """
    window = Window.partitionBy(*group).orderBy(F.col(measure).desc(), F.col(order_key).asc())
    return totals.withColumn(rank_name, F.row_number().over(window).cast("int")).where(
        F.col(rank_name) <= k
    )


def top_pages_per_domain(totals: DataFrame, k: int = TOP_PAGES, period: str = "hour_ts") -> DataFrame:
    """The ``k`` most viewed pages of each domain and period."""
    return top_k(totals, [period, "domain"], k)


def order_report(report: DataFrame, period: str = "hour_ts") -> DataFrame:
    """Number each period's report rows from 1: domains ascending, then rank.

    Adds ``line_no``.  Reports are bounded (``k`` rows per domain), so each
    period's numbering runs in one task.
    """
    window = Window.partitionBy(period).orderBy(F.col("domain").asc(), F.col("rank").asc())
    return report.withColumn("line_no", F.row_number().over(window).cast("int"))

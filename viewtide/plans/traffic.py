"""Traffic published with subtotals: by site, platform, day and hour."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.operators.ranking import sum_page_totals
from viewtide.plans.titles import MOBILE
from viewtide.session import saved

#: The columns that name a period, for hours, days and all dumps.
PERIODS = (["day", "hour_ts"], ["day"], [])


def traffic_rollup(records: DataFrame) -> DataFrame:
    """Views, bytes and distinct pages of each site, platform and period, with all subtotals.

    ``xy.m`` and ``xy.m.d`` are the mobile domains of the sites ``xy`` and ``xy.d``.  A null marks
    a total: over all sites, both platforms, a day's hours or all days.

    Pages cannot be added up over hours, so records are summed per page and period; each page is
    then one row, and sites and platforms are grouped over counts per domain.
    """
    hourly = saved(sum_page_totals(records).withColumn("day", F.col("hour_ts").cast("date")), "hourly-page-totals")
    found = []
    for period in PERIODS:
        pages = hourly if "hour_ts" in period else sum_page_totals(hourly, (*period, "domain", "page"))
        domains = pages.groupBy(*period, "domain").agg(
            F.sum("views").alias("views"), F.sum("response_size").alias("response_size"), F.count(F.lit(1)).alias("pages")
        )
        named = domains.withColumn("site", F.regexp_replace("domain", MOBILE, "$1")).withColumn(
            "platform", F.when(F.col("domain").rlike(MOBILE), "mobile").otherwise("desktop")
        )
        sets = [[*kept, *period] for kept in (["site", "platform"], ["site"], ["platform"], [])]
        totals = named.groupingSets([[F.col(c) for c in s] for s in sets], "site", "platform", *period).agg(
            *[F.sum(c).alias(c) for c in ("views", "response_size", "pages")]
        )
        kinds = {"day": "date", "hour_ts": "timestamp_ntz"}
        spelled = [F.col(c) if c in period else F.lit(None).cast(kind).alias(c) for c, kind in kinds.items()]
        # Without records there is no grand total either.
        found.append(totals.where("pages > 0").select("site", "platform", *spelled, "views", "response_size", "pages"))
    return reduce(DataFrame.union, found)

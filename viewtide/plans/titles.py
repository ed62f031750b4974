"""Totals that join what the dumps count apart: spellings of a title, desktop and mobile sites."""

from __future__ import annotations

import unicodedata
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.operators.ranking import sum_page_totals

#: Titles that can have another spelling: they hold an escaped byte or a character beyond ASCII.
RESPELT = r"%[0-9A-Fa-f]{2}|[^\x00-\x7F]"
#: The first part of a mobile domain, whose second part is ``m``.
MOBILE = r"\A([^.]*)\.m(?=\.|\z)"


def plain_title(page: str) -> str:
    """``page`` with its percent-escapes decoded once, in Unicode form NFC.

    Escapes that do not decode to valid UTF-8 stay as they are.
    """
    try:
        page = unquote_to_bytes(page).decode()
    except UnicodeDecodeError:
        pass
    return unicodedata.normalize("NFC", page)


def _plain_titles(page: Column) -> Column:
    """``plain_title`` of a column; ordinary ASCII titles do not leave the JVM."""

    @F.pandas_udf("string")
    def respelt(pages: pd.Series) -> pd.Series:
        return pages.map(plain_title, na_action="ignore")

    return F.coalesce(respelt(F.when(page.rlike(RESPELT), page)), page)


def merge_title_spellings(records: DataFrame) -> DataFrame:
    """Totals per domain and title, over all percent-escaped and Unicode spellings of it.

    Records are summed per page text first, so each text is decoded once per domain.
    """
    pages = sum_page_totals(records, ("domain", "page"))
    return (
        pages.withColumn("title", _plain_titles(F.col("page")))
        .groupBy("domain", "title")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("views").alias("views"),
            F.sum("response_size").alias("response_size"),
        )
    )


def mobile_share_by_page(records: DataFrame) -> DataFrame:
    """Views of each page on the desktop and the mobile domain of its site, and the mobile share.

    ``xy.m`` and ``xy.m.d`` are the mobile domains of ``xy`` and ``xy.d``.  The share is
    null where the views add up to 0.
    """
    domain, views = F.col("domain"), F.col("views")
    mobile = domain.rlike(MOBILE)
    totals = (
        records.groupBy(F.regexp_replace(domain, MOBILE, "$1").alias("site"), "page")
        .agg(
            F.sum(F.when(mobile, 0).otherwise(views)).alias("desktop_views"),
            F.sum(F.when(mobile, views).otherwise(0)).alias("mobile_views"),
        )
    )
    both = F.col("desktop_views") + F.col("mobile_views")
    return totals.withColumn("mobile_share", F.when(both != 0, F.col("mobile_views") / both))

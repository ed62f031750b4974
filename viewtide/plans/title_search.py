"""Lookups by title: suggestions for a search box, and titles that are probably misspelt."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.operators.ranking import sum_page_totals
from viewtide.operators.sizing import broadcast_if_small
from viewtide.session import saved

#: Titles are extended to prefixes of this length first, and then to twice the length each time.
FIRST_PREFIXES = 4
#: Prefixes that a task spells out and sorts at a time.
TASK_PREFIXES = 500_000


def _page_views(records: DataFrame) -> DataFrame:
    return sum_page_totals(records, ("domain", "page")).select("domain", "page", "views")


def title_suggestions(records: DataFrame, n: int = 10) -> DataFrame:
    """For each beginning that titles of a domain share, its ``n`` most viewed pages that start with it.

    A prefix has one character or more and at least two pages.  Ties in views go by page.

    Prefixes are spelt out in bands of growing length.  Only titles that share the shortest prefix
    of a band with another page enter it, so what a title has for itself costs little.  Titles are
    dealt to tasks in their order before they are spelt out, about ``TASK_PREFIXES`` prefixes to
    each.  Most titles that share a prefix then meet in one task, which passes on ``n`` of them; a
    prefix such as one letter, which a large part of all pages share, is limited to ``n`` in each task.
    """
    pages = saved(_page_views(records).where("page <> ''").withColumn("size", F.char_length("page")), "suggested-pages")
    bands, asked, first, last = [], pages, 1, FIRST_PREFIXES
    while not asked.isEmpty():
        bands.append(asked.select("domain", "page", "views", F.lit(first).alias("first"), F.least("size", F.lit(last)).alias("last")))
        longer = asked.where(F.col("size") > last).withColumn("start", F.xxhash64("domain", F.substring("page", 1, last + 1)))
        shared = longer.groupBy("start").agg(F.count("*").alias("n")).where("n > 1").select("start")
        asked = saved(longer.join(shared, "start", "left_semi").select(pages.columns), "shared-titles")
        first, last = last + 1, 2 * last
    if not bands:
        bands = [pages.select("domain", "page", "views", F.lit(1).alias("first"), F.lit(1).alias("last"))]
    titles = reduce(DataFrame.union, bands)
    prefixes = titles.agg(F.sum(F.expr("last - first + 1"))).first()[0] or 0
    dealt = titles.repartitionByRange(prefixes // TASK_PREFIXES + 1, "domain", "page")
    spelt = dealt.select("domain", "page", "views", F.explode(F.sequence("first", "last")).alias("length"))
    prefixed = spelt.select("domain", F.expr("substring(page, 1, length)").alias("prefix"), "page", "views")
    group = Window.partitionBy("domain", "prefix")
    order = group.orderBy(F.desc("views"), "page")
    ranked = prefixed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    several = ranked.withColumn("pages", F.count("*").over(group)).where("pages > 1") if n > 1 else ranked
    return several.select("domain", "prefix", "rank", "page", "views")


def _without(page: Column, place: Column) -> Column:
    """``page`` without the character at ``place`` (from 0); whole where that is null."""
    return F.when(place.isNull(), page).otherwise(F.concat(page.substr(F.lit(1), place), page.substr(place + 2, F.char_length(page))))


def _likely(pages: DataFrame, factor: int) -> DataFrame:
    """``pages`` without those that cannot be one error from a page with ``factor`` times their views, or be that page.

    An error leaves the first or the last half of a title as it is, but for a character.  Two halves
    are far fewer rows than a title spelt out, whose work grows with the square of its length.
    """
    size = F.char_length("page")

    def halves(length: Column) -> list[Column]:
        """The halves that a title of ``length`` would share with this one."""
        half = F.greatest(F.floor((length - 2) / 2).cast("int"), F.lit(0))
        parts = page.substr(F.lit(1), half), page.substr(size - half + 1, half)
        return [F.xxhash64("kind", length, F.lit(side), part) for side, part in enumerate(parts)]

    page = F.col("page")
    near = F.array(*halves(size - 1), *halves(size), *halves(size + 1))
    half = F.explode(F.when(F.col("views") >= factor, near).otherwise(F.array(*halves(size)))).alias("half")
    every = pages.select("id", "views", half)
    groups = every.groupBy("half").agg(F.min("views").alias("least"), F.max("views").alias("most"))
    shared = saved(groups.where(_rarer("least", "most", factor)).select("half"), "shared-halves")
    likely = saved(every.join(broadcast_if_small(shared), "half", "left_semi").select("id").distinct(), "likely-titles")
    return pages.join(broadcast_if_small(likely), "id", "left_semi").select(pages.columns)


def _rarer(views: str, others: str, factor: int) -> Column:
    """Whether ``others`` is at least ``factor`` times ``views``."""
    return F.col(views) <= F.floor(F.col(others) / F.lit(factor).cast("decimal(10,0)"))


def misspelt_titles(records: DataFrame, factor: int = 100, shortest: int = 5) -> DataFrame:
    """Pages that are one typing error from a page of the domain with ``factor`` times their views.

    An error is a character added, left out or replaced, or two neighbours swapped.  Both titles
    have at least ``shortest`` characters and the same digits in the same order.  Returns domain,
    page, views, meant_page (the most viewed such page, ties by page) and meant_views.

    Two titles one error apart become equal when at most one character is taken out of each.  The
    titles are joined on hashes of what is left then, so no page is compared with all others.
    """
    pages = _page_views(records).where((F.char_length("page") >= shortest) & (F.col("views") >= 1))
    digits = F.regexp_replace("page", "[^0-9]", "")
    pages = pages.select(F.monotonically_increasing_id().alias("id"), "*", F.xxhash64("domain", digits).alias("kind"))
    pages = saved(_likely(saved(pages, "long-enough-titles"), factor), "spelt-titles")
    places = F.array_append(F.sequence(F.lit(0), F.char_length("page") - 1), F.lit(None).cast("int"))
    spelt = pages.select("id", "views", "kind", "page", F.explode(places).alias("place"))
    spelt = spelt.select("id", "views", "place", F.xxhash64("kind", _without(F.col("page"), F.col("place"))).alias("key"))
    popular = spelt.where(F.col("views") >= factor).toDF("meant_id", "meant_views", "meant_place", "key")
    pairs = saved(spelt.join(broadcast_if_small(saved(popular, "popular-titles")), "key").where(_rarer("views", "meant_views", factor)), "likely-misspelt")

    named = pairs.join(pages.select("id", "domain", "page"), "id")
    named = named.join(pages.select(F.col("id").alias("meant_id"), F.col("domain").alias("meant_domain"), F.col("page").alias("meant_page")), "meant_id")
    page, place, meant, other = (F.col(c) for c in ("page", "place", "meant_page", "meant_place"))
    removed, other_removed = page.substr(place + 1, F.lit(1)), meant.substr(other + 1, F.lit(1))
    one_error = (
        (place.isNull() != other.isNull())
        | (place == other)
        | ((F.abs(place - other) == 1) & (removed == other_removed))
    )
    # Hashes bring titles together; the texts decide.
    equal = (F.col("domain") == F.col("meant_domain")) & (_without(page, place) == _without(meant, other))
    best = Window.partitionBy("domain", "page").orderBy(F.desc("meant_views"), "meant_page")
    found = named.where(one_error & (page != meant) & equal).withColumn("rank", F.row_number().over(best)).where("rank = 1")
    return found.select("domain", "page", "views", "meant_page", "meant_views")

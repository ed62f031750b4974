"""Analyses of kept page-view records (well-formed lines after the blacklist).

Every analysis first reduces records to page totals per hour (a hash
aggregate with a map-side partial step), then works on those totals.  Counts
of distinct pages are counts of rows of an aggregate, never a collected set,
and rankings filter on a row number so Spark limits each group before the
shuffle.  No step gathers a whole domain into one task: the largest domain
is combined inside every task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtide.operators.ranking import TOP_PAGES, sum_page_totals, top_k, top_pages_per_domain
from viewtide.operators.parse import drop_empty_keys
from viewtide.plans.hourly import report_from_totals, top_pages_report
from viewtide.session import materialize, saved

#: Page totals that a task copies into windows at a time.
TASK_TOTALS = 500_000


def one_hour():
    """A one-hour interval, for stepping zone-free hours."""
    return F.make_dt_interval(hours=F.lit(1))


def page_hour_totals(records: DataFrame) -> DataFrame:
    """``hour_ts, domain, page, views, response_size, lines`` per page and hour."""
    return sum_page_totals(records, ("hour_ts", "domain", "page"), with_lines=True)


def domain_hourly_totals(records: DataFrame) -> DataFrame:
    """Per hour and domain: distinct pages, lines, views and response size."""
    return (
        page_hour_totals(records)
        .groupBy("hour_ts", "domain")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("views").cast("bigint").alias("views"),
            F.sum("response_size").cast("bigint").alias("response_size"),
        )
    )


def with_day(df: DataFrame) -> DataFrame:
    """Add ``day``, the calendar date of ``hour_ts``."""
    return df.withColumn("day", F.col("hour_ts").cast("date"))


def domain_daily_totals(records: DataFrame) -> DataFrame:
    """Per calendar day and domain: hours with kept lines, distinct pages, sums."""
    hourly = with_day(page_hour_totals(records))
    # One bit per hour of the day, so that hours are counted in the same pass as pages.
    hour_bit = F.expr("shiftleft(1, hour(hour_ts))")
    by_page = hourly.groupBy("day", "domain", "page").agg(
        F.sum("views").alias("views"),
        F.sum("response_size").alias("response_size"),
        F.bit_or(hour_bit).alias("hour_bits"),
    )
    totals = by_page.groupBy("day", "domain").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("views").cast("bigint").alias("views"),
        F.sum("response_size").cast("bigint").alias("response_size"),
        F.bit_count(F.bit_or("hour_bits")).cast("int").alias("hours"),
    )
    return totals.select(
        "day", "domain", "hours", "pages", "views", "response_size"
    )


def daily_top_pages(records: DataFrame, n: int = TOP_PAGES) -> DataFrame:
    """Top ``n`` pages of each domain per calendar day."""
    return top_pages_report(with_day(records), n, period="day")


def range_top_pages(records: DataFrame, start=None, end=None, n: int = TOP_PAGES) -> DataFrame:
    """Top ``n`` pages of each domain over the hours ``start <= hour_ts < end``."""
    if start is not None:
        records = records.where(F.col("hour_ts") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        records = records.where(F.col("hour_ts") < F.lit(end).cast("timestamp_ntz"))
    ranged = records.withColumn("range", F.lit(0))
    return top_pages_report(ranged, n, period="range").drop("range")


def top_domains_per_hour(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed domains of each hour, ties by domain."""
    totals = sum_page_totals(records, ("hour_ts", "domain"))
    return top_k(totals, ["hour_ts"], n, order_key="domain").select(
        "hour_ts", "domain", "views", "response_size", "rank"
    )


def page_lifetime_stats(records: DataFrame) -> DataFrame:
    """Per page key: first and last hour, hours present and sums over all dumps."""
    return (
        page_hour_totals(records)
        .groupBy("domain", "page")
        .agg(
            F.min("hour_ts").alias("first_hour"),
            F.max("hour_ts").alias("last_hour"),
            F.count(F.lit(1)).cast("int").alias("hours"),
            F.sum("views").cast("bigint").alias("views"),
            F.sum("response_size").cast("bigint").alias("response_size"),
        )
    )


def active_hours(totals: DataFrame) -> DataFrame:
    """Hours with at least one kept line (from records or any totals per hour)."""
    return totals.select("hour_ts").distinct()


def hours_after_active(totals: DataFrame) -> DataFrame:
    """Hours ``h`` with kept lines whose previous hour also has kept lines."""
    active = active_hours(totals)
    previous = active.select((F.col("hour_ts") + one_hour()).alias("hour_ts"))
    return active.join(previous, ["hour_ts"], "left_semi")


def shifted_to_next_hour(df: DataFrame) -> DataFrame:
    """Move each row one hour later, so hour ``h-1`` lines up with ``h``."""
    return df.withColumn("hour_ts", F.col("hour_ts") + one_hour())


def trending_pages(records: DataFrame, n: int = 10) -> DataFrame:
    """Per domain and hour, the ``n`` pages whose views grew most since the hour before.

    The previous hour's views come from ``lag`` over each page's hours, so no
    self-join is needed; a page's window holds at most one row per hour.
    """
    totals = page_hour_totals(records).select("hour_ts", "domain", "page", "views")
    by_page = Window.partitionBy("domain", "page").orderBy("hour_ts")
    follows = F.lag("hour_ts").over(by_page) == F.col("hour_ts") - one_hour()
    prev = F.when(follows, F.lag("views").over(by_page)).otherwise(F.lit(0)).cast("bigint")
    growth = totals.withColumn("prev_views", prev).withColumn(
        "growth", (F.col("views") - F.col("prev_views")).cast("bigint")
    )
    # The small ranked result has a row for every active hour, so it also tells which follow another.
    ranked = materialize(top_k(growth, ["hour_ts", "domain"], n, measure="growth"))
    return ranked.join(hours_after_active(ranked), ["hour_ts"], "left_semi").select(
        "hour_ts", "domain", "page", "views", "prev_views", "growth", "rank"
    )


def top_page_entrants(records: DataFrame) -> DataFrame:
    """Pages entering or leaving a domain's hourly top list between consecutive hours."""
    ranked = materialize(top_pages_per_domain(page_hour_totals(records), TOP_PAGES, "hour_ts"))
    report = drop_empty_keys(ranked)
    qualifying = hours_after_active(ranked)
    now = report.select("hour_ts", "domain", "page", F.col("rank").alias("rank_now"))
    before = shifted_to_next_hour(report).select(
        "hour_ts", "domain", "page", F.col("rank").alias("rank_before")
    )
    both = now.join(before, ["hour_ts", "domain", "page"], "full").join(
        qualifying, ["hour_ts"], "left_semi"
    )
    changed = both.where(F.col("rank_now").isNull() | F.col("rank_before").isNull())
    return changed.select(
        "hour_ts",
        "domain",
        "page",
        F.when(F.col("rank_before").isNull(), F.lit("entered")).otherwise(F.lit("left")).alias(
            "change"
        ),
        F.coalesce(F.col("rank_now"), F.col("rank_before")).alias("rank"),
    )


def top_slot_persistence(report: DataFrame) -> DataFrame:
    """Per page in any hourly top list: hours listed, best rank, first hour, listed views."""
    return report.groupBy("domain", "page").agg(
        F.count(F.lit(1)).cast("int").alias("hours_in_top"),
        F.min("rank").cast("int").alias("best_rank"),
        F.min("hour_ts").alias("first_hour"),
        F.sum("views").cast("bigint").alias("views"),
    )


def daily_top_page_churn(records: DataFrame) -> DataFrame:
    """Per domain and calendar day: how many distinct pages held an hourly top-25 place.

    25 means the same pages all day; higher values mean a volatile top list.
    Also gives the hours of the day with a report.
    """
    report = with_day(report_from_totals(page_hour_totals(records)))
    per_page = report.groupBy("day", "domain", "page").agg(F.count(F.lit(1)).alias("hours"))
    hours = report.select("day", "domain", "hour_ts").distinct().groupBy("day", "domain").agg(
        F.count(F.lit(1)).cast("int").alias("hours")
    )
    pages = per_page.groupBy("day", "domain").agg(F.count(F.lit(1)).alias("top_pages"))
    return pages.join(hours, ["day", "domain"]).select("day", "domain", "hours", "top_pages")


def top25_view_share(records: DataFrame) -> DataFrame:
    """Per domain and hour: share of kept views held by the reported top pages."""
    totals = saved(page_hour_totals(records), "page-hour-totals")
    by_domain = totals.groupBy("hour_ts", "domain").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("views").cast("bigint").alias("total_views")
    )
    top = (
        report_from_totals(totals)
        .groupBy("hour_ts", "domain")
        .agg(F.sum("views").cast("bigint").alias("top_views"))
    )
    joined = by_domain.join(top, ["hour_ts", "domain"], "left").withColumn(
        "top_views", F.coalesce(F.col("top_views"), F.lit(0)).cast("bigint")
    )
    return joined.select(
        "hour_ts",
        "domain",
        "pages",
        "top_views",
        "total_views",
        F.when(F.col("total_views") != 0, F.col("top_views") / F.col("total_views")).alias("share"),
    )


def single_view_page_share(records: DataFrame) -> DataFrame:
    """Per domain and hour: pages, pages with exactly one view, and their share."""
    counts = (
        sum_page_totals(records)
        .groupBy("hour_ts", "domain")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.count_if(F.col("views") == 1).alias("single_view_pages"),
        )
    )
    return counts.withColumn("share", F.col("single_view_pages") / F.col("pages"))


def log2_bucket(views):
    """floor(log2(views)) for views >= 1, from the bit length; -1 otherwise."""
    return F.when(views >= 1, F.length(F.bin(views)) - 1).otherwise(F.lit(-1)).cast("int")


def views_log_histogram(records: DataFrame) -> DataFrame:
    """Per domain, hourly page totals counted in powers-of-two buckets."""
    totals = sum_page_totals(records).withColumn("bucket", log2_bucket(F.col("views")))
    return totals.groupBy("domain", "bucket").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("views").cast("bigint").alias("views")
    )


QUANTILES = {"p50": 50, "p90": 90, "p99": 99}


def views_quantiles_exact(records: DataFrame) -> DataFrame:
    """Nearest-rank median, p90 and p99 of hourly page totals per domain.

    The totals are first counted per distinct value, so the running count per
    domain orders distinct values rather than every page total.
    """
    totals = sum_page_totals(records)
    values = totals.groupBy("domain", "views").agg(F.count(F.lit(1)).alias("count"))
    running = Window.partitionBy("domain").orderBy("views").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy("domain")
    cumulative = values.withColumns(
        {"cum": F.sum("count").over(running), "n": F.sum("count").over(whole)}
    )
    # Smallest value whose running count reaches q * n (integer percent arithmetic).
    aggs = [
        F.min(F.when(F.col("cum") * 100 >= F.col("n") * pct, F.col("views"))).alias(name)
        for name, pct in QUANTILES.items()
    ]
    return cumulative.groupBy("domain").agg(
        F.first("n").cast("bigint").alias("n"), *aggs, F.max("views").alias("max_views")
    )


def approx_views_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 per domain from mergeable quantile sketches."""
    totals = sum_page_totals(records)
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return (
        totals.groupBy("domain")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "domain",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_distinct_pages(records: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct pages per domain and hour.

    Uses mergeable HLL sketches (partial per task, merged after the shuffle).
    Small groups stay in the sketch's sparse list mode, which is practically
    exact; large ones have a relative standard error near 1.04 / 2^(k/2).
    The sketch skips empty strings, so every page is prefixed with one fixed
    character: the empty page counts and distinct pages stay distinct.
    """
    marked = F.concat(F.lit("p"), F.col("page"))
    return records.groupBy("hour_ts", "domain").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(marked, lg_config_k)).cast("double").alias(
            "approx_pages"
        )
    )


def heavy_hitter_pages(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pages holding at least ``min_share`` of their domain's views over all dumps.

    Page totals are exact sums from a partial aggregate, so the estimate is
    exact; the domain total is a second aggregate over those page totals.
    """
    pages = sum_page_totals(records, ("domain", "page")).select("domain", "page", "views")
    domains = pages.groupBy("domain").agg(F.sum("views").alias("domain_views"))
    return (
        pages.join(domains.where(F.col("domain_views") > 0), ["domain"])
        .where(F.col("views") >= F.col("domain_views") * F.lit(min_share))
        .select("domain", "page", F.col("views").cast("bigint").alias("est_views"))
    )


def ties_at_cut(records: DataFrame, n: int = TOP_PAGES) -> DataFrame:
    """Domain-hours whose pages ranked ``n`` and ``n + 1`` have equal views."""
    totals = sum_page_totals(records).select("hour_ts", "domain", "page", "views")
    head = top_k(totals, ["hour_ts", "domain"], n + 1)
    cut = head.groupBy("hour_ts", "domain").agg(
        F.max(F.when(F.col("rank") == n, F.col("views"))).alias("at_cut"),
        F.max(F.when(F.col("rank") == n + 1, F.col("views"))).alias("after_cut"),
    )
    tied = cut.where(F.col("at_cut") == F.col("after_cut")).select(
        "hour_ts", "domain", F.col("at_cut").alias("tied_views")
    )
    kept = (
        head.where(F.col("rank") <= n)
        .join(tied, ["hour_ts", "domain"])
        .where(F.col("views") == F.col("tied_views"))
        .groupBy("hour_ts", "domain")
        .agg(F.count(F.lit(1)).alias("kept"))
    )
    # Joining on the tied value too spreads a large domain's pages over many
    # partitions instead of sending them all to one.
    tied_pages = (
        totals.join(tied.withColumnRenamed("tied_views", "views"), ["hour_ts", "domain", "views"])
        .groupBy("hour_ts", "domain", F.col("views").alias("tied_views"))
        .agg(F.count(F.lit(1)).alias("tied_pages"))
    )
    return tied_pages.join(kept, ["hour_ts", "domain"]).select(
        "hour_ts", "domain", "tied_views", "tied_pages", "kept"
    )


def bytes_per_view_by_domain(records: DataFrame) -> DataFrame:
    """Average response bytes per view per domain, over lines that report a size."""
    sized = records.where((F.col("response_size") > 0) & (F.col("views") > 0))
    return (
        sized.groupBy("domain")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("views").cast("bigint").alias("views"),
            F.sum("response_size").cast("bigint").alias("response_size"),
        )
        .withColumn("bytes_per_view", F.col("response_size") / F.col("views"))
    )


def repeated_key_rows(records_with_line: DataFrame) -> DataFrame:
    """Keys on more than one line of an hour's dump, with distinct line texts."""
    by_text = records_with_line.groupBy("hour_ts", "domain", "page", "line").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("views").alias("views")
    )
    return (
        by_text.groupBy("hour_ts", "domain", "page")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.count(F.lit(1)).alias("distinct_lines"),
            F.sum("views").cast("bigint").alias("views"),
        )
        .where(F.col("lines") > 1)
    )


def sliding_window_top_pages(records: DataFrame, width_hours: int = 3, n: int = TOP_PAGES) -> DataFrame:
    """Top ``n`` pages per domain over windows ``[w, w + width)`` advancing one hour.

    Hourly page totals are computed first, then each is counted in the
    ``width`` windows that contain its hour.  The totals are placed by page
    before they are copied, so summing the copies needs no shuffle.  They are
    counted first, so that each task copies about ``TASK_TOTALS`` of them at most.
    """
    totals = saved(sum_page_totals(records), "hourly-page-totals")
    tasks = -(-totals.count() // TASK_TOTALS)
    totals = totals.repartition(*([tasks] if tasks > 1 else []), "domain", "page")
    offsets = F.sequence(F.lit(0), F.lit(width_hours - 1))
    spread = totals.select(
        F.explode(offsets).alias("offset"), "hour_ts", "domain", "page", "views", "response_size"
    ).withColumn("window_start", F.col("hour_ts") - F.make_dt_interval(hours=F.col("offset")))
    report = top_pages_report(spread, n, period="window_start")
    return report.select(
        "window_start",
        (F.col("window_start") + F.make_dt_interval(hours=F.lit(width_hours))).alias("window_end"),
        "domain",
        "page",
        "views",
        "response_size",
        "rank",
    )


def domain_hourly_change(records: DataFrame) -> DataFrame:
    """Hour-over-hour change of each domain's kept views; gaps are not bridged."""
    totals = materialize(sum_page_totals(records, ("hour_ts", "domain")).select("hour_ts", "domain", "views"))
    previous = shifted_to_next_hour(totals).withColumnRenamed("views", "prev_views")
    both = totals.join(previous, ["hour_ts", "domain"], "full").join(
        hours_after_active(totals), ["hour_ts"], "left_semi"
    )
    views = F.coalesce(F.col("views"), F.lit(0)).cast("bigint")
    prev = F.coalesce(F.col("prev_views"), F.lit(0)).cast("bigint")
    return both.select(
        "hour_ts",
        "domain",
        views.alias("views"),
        prev.alias("prev_views"),
        (views - prev).alias("change"),
        F.when(prev != 0, views / prev).alias("ratio"),
    )


def new_pages_per_hour(records: DataFrame) -> DataFrame:
    """Per domain and hour: kept pages, and those seen for the first time."""
    present = records.select("hour_ts", "domain", "page").distinct()
    first = F.min("hour_ts").over(Window.partitionBy("domain", "page"))
    marked = present.withColumn("is_new", F.col("hour_ts") == first)
    return marked.groupBy("hour_ts", "domain").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if("is_new").alias("new_pages")
    )


def file_profile(annotated: DataFrame) -> DataFrame:
    """Per dump file: lines, empty-key and malformed lines, distinct keys, sums."""
    ok = F.col("views_ok") & F.col("size_ok")
    per_key = annotated.groupBy("file_name", "hour_ts", "domain", "page").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok).alias("valid_lines"),
        F.sum(F.when(ok, F.col("views"))).alias("views"),
        F.sum(F.when(ok, F.col("response_size"))).alias("response_size"),
    )
    empty_key = (F.col("domain") == "") & (F.col("page") == "")
    return per_key.groupBy("file_name", "hour_ts").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum(F.when(empty_key, F.col("valid_lines")).otherwise(0)).cast("bigint").alias(
            "empty_key_lines"
        ),
        F.sum(F.col("lines") - F.col("valid_lines")).cast("bigint").alias("malformed_lines"),
        F.count_if(F.col("valid_lines") > 0).alias("keys"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("views"),
        F.coalesce(F.sum("response_size"), F.lit(0)).cast("bigint").alias("response_size"),
    )

"""Quality rules on texts, and a verdict on the host from its documents' failures.

The measures of every text are computed in one pass and saved.  Failures are then counted
per host, the rates shrunk towards the mean of all hosts, and documents of hosts that
surely fail too often leave with them.  Built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.llm.common import words
from viewtide.llm.reputation import prior_strength, surely_above
from viewtide.operators.sizing import broadcast_if_small
from viewtide.session import saved

SYMBOLS = r"[#*$%&|<>]"
#: Words in a window that may repeat.
WINDOW = 5


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where a lambda refers to it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(terms: str) -> Column:
    """Words in windows of five that occur twice or more in an array of words.

    Windows are compared by a 64-bit hash, and only texts in which one repeats are sorted
    to find where.
    """
    size = F.size(terms)
    starts = F.sequence(F.lit(0), size - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(terms, i + 1, F.lit(WINDOW))))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda s: F.filter(
            F.transform(s, lambda e, k: F.when((F.get(s, k - 1)["h"] == e["h"]) | (F.get(s, k + 1)["h"] == e["h"]), e["i"])),
            lambda i: i.isNotNull(),
        )
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n"))
        step = lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"))
        return F.aggregate(F.sort_array(_let(placed, twice)), start, step, lambda a: a["n"])

    repeats = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))
    return F.when(size > WINDOW, repeats).otherwise(F.lit(0).cast("long"))


def measures(docs: DataFrame, host: str) -> DataFrame:
    """Counts per document: words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        "doc_id",
        F.col(host).alias("host"),
        words("text").alias("terms"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    return split.select(
        "doc_id",
        "host",
        F.size("terms").cast("long").alias("n_words"),
        F.char_length(F.array_join("terms", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        repeated_words("terms").alias("n_repeat_words"),
    )


def apply_host_rules(docs: DataFrame, host: str = "source", limit: float = 0.5) -> DataFrame:
    """Judge documents by their own text, then by how often their host's documents fail.

    Takes ``doc_id``, ``text`` and the column named by ``host``.  Returns doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (fewer than 10 words, or
    over 20 % of them in repeated windows), kept and host_failed.  For the host, documents
    also fail with a symbol for every ten characters or with half their words in few lines
    over and over.  Null and empty texts have no words and fail; documents without a host
    are judged by their text alone.  Other columns are ignored.
    """
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = saved(measures(docs, host).withColumn("base_failed", base), "quality-measures")
    failed = F.col("base_failed") | (10 * F.col("n_symbols") > F.col("word_chars")) | (2 * F.col("n_dup_lines") > F.col("n_words") / 10)
    hosts = judged.where("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("n"), F.sum(failed.cast("long")).alias("failed"))
    total = hosts.agg(F.sum("failed"), F.sum("n")).first()
    hosts = hosts.withColumn("around", F.lit(total[0] / total[1] if total[1] else 0.0))
    verdicts = hosts.select("host", surely_above(prior_strength(hosts), limit).alias("host_failed"))
    joined = judged.join(broadcast_if_small(verdicts), "host", "left")
    host_failed = F.coalesce("host_failed", F.lit(False))
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~host_failed).alias("kept"), host_failed.alias("host_failed"),
    )

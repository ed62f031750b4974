"""Mixing sources to target sizes by entropy balancing.

Among all ways to repeat or thin out documents that give each source its target number of
words, entropy balancing takes the one nearest to using every document once.  Its rates are
``min(cap, exp(tilt * size))`` with one tilt per source, which Newton's method finds from
the convex dual.  Rates depend on a document's source and size alone, so the iterations
run over counts of documents per source and size, never over the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.llm.common import words
from viewtide.operators.sizing import broadcast_if_small
from viewtide.session import materialize, saved

#: Before a source's name, and in place of a missing one: keys are never null and sort as names do, null last.
NAMED, UNNAMED = "s", "t"
#: Documents of one source and size that are numbered together.
NUMBERED_TOGETHER = 256


def source_key(source: str) -> Column:
    return F.coalesce(F.concat(F.lit(NAMED), F.col(source).cast("string")), F.lit(UNNAMED))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """``(key, source_size, target)``: ``share`` of all words, dealt out by weight.

    Sources take the weights in the order of their keys, repeating.  No source gets more
    than ``cap`` times its size; the excess goes to the others by weight.  The windows
    hold one row per source.
    """
    table = F.array(*[F.lit(float(w)) for w in weights])
    named = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy("key")) - 1
    named = named.withColumn("weight", F.get(table, place % len(weights))).withColumn("most", cap * F.col("source_size"))
    # Sources reach their cap in this order; the level at which the rest share is the highest that holds.
    filled = Window.orderBy(F.col("most") / F.col("weight"), "key")
    before, rest = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    left = share * F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0))
    named = named.withColumn("level", left / F.sum("weight").over(rest))
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(whole)
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.coalesce(level, F.lit(float("inf"))))
    return named.select("key", "source_size", target.alias("target"))


def _rate(cap: float) -> Column:
    """The exponentially tilted rate of a document ``x`` times as long as its source's mean."""
    return F.least(F.lit(float(cap)), F.exp(F.least(F.col("tilt") * F.col("x"), F.lit(50.0))))


def balance(counts: DataFrame, targets: DataFrame, cap: float, tolerance: float = 1e-5) -> DataFrame:
    """``(key, mean, tilt)``: the tilt per source at which its expected words meet the target.

    ``counts`` is ``(key, size, n)``.  Each round is one distributed sum of the dual's
    gradient and curvature.  The root stays bracketed: where a Newton step would leave the
    bracket, it is halved instead.
    """
    mean = F.sum(F.col("size") * F.col("n")) / F.sum("n")
    state = counts.groupBy("key").agg(mean.alias("mean")).join(targets, "key")
    # At a tilt of `mean`, every document is at the cap.
    start = F.when(F.col("target") >= cap * F.col("source_size"), F.col("mean")).otherwise(F.log((F.col("target") + 1e-9) / F.col("source_size")))
    state = state.select("key", "mean", "target", start.alias("tilt"), (-50 * F.col("mean")).alias("low"), F.col("mean").alias("high"))
    state = materialize(state)
    while True:
        each = counts.join(state, "key").withColumn("x", F.col("size") / F.col("mean"))
        taken = F.col("n") * F.col("size") * _rate(cap)
        sums = each.groupBy(*state.columns).agg(
            (F.sum(taken) - F.col("target")).alias("over"),
            F.sum(F.when(_rate(cap) < cap, taken * F.col("x")).otherwise(0.0)).alias("slope"),
        )
        sums = sums.withColumns(
            {
                "low": F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low")),
                "high": F.when(F.col("over") > 0, F.col("tilt")).otherwise(F.col("high")),
                "newton": F.col("tilt") - F.try_divide("over", "slope"),
            }
        )
        done = (F.abs("over") <= tolerance * F.col("target") + 1e-3) | (F.col("high") - F.col("low") <= 1e-12 * F.col("mean"))
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        move = F.when(inside, F.col("newton")).otherwise((F.col("low") + F.col("high")) / 2)
        tilt = F.when(done, F.col("tilt")).otherwise(move)
        moved = materialize(sums.select("key", "mean", "target", tilt.alias("tilt"), "low", "high", done.alias("done")))
        state = moved.drop("done")
        if moved.where("NOT done").isEmpty():
            return state.select("key", "mean", "tilt")


def _whole_copies(rows: pd.DataFrame) -> pd.DataFrame:
    """Turn one source's rates into whole copies, from the largest documents down.

    Words that rounding leaves over are passed on to the next size, so only a fraction of
    the smallest documents remains.
    """
    rows, owed, copies = rows.sort_values("size", ascending=False), 0.0, []
    for size, n, rate, most in zip(rows["size"], rows["n"], rows["rate"], rows["most"], strict=True):
        owed += size * n * rate
        copies.append(int(min(max(round(owed / size), 0), most * n)))
        owed -= copies[-1] * size
    return rows.assign(copies=copies)[["key", "size", "n", "copies"]]


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, cap: int = 2) -> DataFrame:
    """Decide how often a training mix takes each document.

    Takes ``doc_id``, ``text`` and ``source`` and returns per row: doc_id, size (words),
    source_size, target (words of its source in the mix), taken (words of this document in
    the mix) and copies (0 to ``cap``).  Documents without words are never taken; a null
    source is a source of its own.  Where a source gives less than it has, its longer
    documents give way first.  Reruns agree: ties are settled by a hash of the id.
    """
    sizes = saved(
        docs.select("doc_id", source_key("source").alias("key"), F.size(words("text")).cast("long").alias("size")), "mixing-sizes"
    )
    targets = materialize(source_targets(sizes, weights, share, cap))
    counts = materialize(sizes.where("size > 0").groupBy("key", "size").agg(F.count("*").alias("n")))
    rated = counts.join(balance(counts, targets, cap), "key").withColumn("x", F.col("size") / F.col("mean"))
    rated = rated.select("key", "size", "n", _rate(cap).alias("rate"), F.lit(cap).alias("most"))
    whole = materialize(rated.groupBy("key").applyInPandas(_whole_copies, "key string, size long, n long, copies long"))

    # Of n equal documents, `copies % n` get one copy more: those that come first by hash,
    # numbered in slots so that no task numbers a large group alone.
    placed = sizes.join(broadcast_if_small(whole), ["key", "size"], "left")
    placed = placed.withColumn("slot", F.pmod(F.xxhash64("doc_id"), F.floor(F.col("n") / NUMBERED_TOGETHER) + 1))
    uneven = F.coalesce(F.col("copies") % F.col("n") > 0, F.lit(False))
    slots = placed.where(uneven).groupBy("key", "size", "slot").agg(F.count("*").alias("in_slot"))
    earlier = Window.partitionBy("key", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("before", F.coalesce(F.sum("in_slot").over(earlier), F.lit(0))).drop("in_slot")
    order = Window.partitionBy("key", "size", "slot").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    numbered = placed.where(uneven).withColumn("place", F.row_number().over(order))
    numbered = numbered.join(broadcast_if_small(slots), ["key", "size", "slot"])
    more = (F.col("place") + F.col("before") <= F.col("copies") % F.col("n")).cast("int")
    columns = ["doc_id", "key", "size", "n", "copies"]
    each = placed.where(~uneven).select(*columns, F.lit(0).alias("more")).union(numbered.select(*columns, more.alias("more")))
    copies = F.coalesce(F.floor(F.col("copies") / F.col("n")) + F.col("more"), F.lit(0)).cast("int")
    joined = each.withColumn("copies", copies).join(broadcast_if_small(targets), "key")
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")

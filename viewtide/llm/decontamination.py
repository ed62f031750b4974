"""Benchmark passages in training documents, found with a positional inverted index.

The index stores a posting ``(term, doc_id, position)`` for every occurrence of a term of
the benchmark, in the shared folder.  A passage is looked up from its rarest terms: their
posting lists, shifted by each term's offset in the passage, are intersected on
``(document, passage, shift)``.  Only where the rare terms agree are the postings of the
remaining terms read to confirm the match word by word.  Built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.llm.common import row_key
from viewtide.operators.sizing import broadcast_if_small
from viewtide.session import materialize, saved

#: Everything in ASCII but digits and letters separates words.
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The term of the posting that marks a document's end; its position is the number of words.
END = 0


def _terms(text: str) -> Column:
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), NO_WORD), "")


def _lower_ascii(word: str) -> Column:
    """Lower-case A-Z alone; the slower way is only taken for words beyond ASCII."""
    plain = F.octet_length(word) == F.char_length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def passage_terms(passages: DataFrame) -> DataFrame:
    """``(item_id, place, word, size)``: the words of each passage, and how many it has."""
    terms = passages.select("item_id", _terms("text").alias("terms"))
    placed = terms.select("item_id", F.size("terms").alias("size"), F.posexplode("terms").alias("place", "word"))
    return placed.select("item_id", "place", _lower_ascii("word").alias("word"), "size")


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings ``(term, doc_id, position)`` of all documents for the terms of ``vocabulary``.

    ``vocabulary`` is ``(word, term)`` with terms above 0.  Every document, empty or null
    text included, also has an end posting.  Written map-side, without a shuffle.
    """
    marked = vocabulary.select("word", "term").union(docs.sparkSession.sql(f"SELECT '' AS word, {END}L AS term"))
    ended = F.concat(_terms("text"), F.array(F.lit("")))
    words = docs.select("doc_id", F.posexplode(ended).alias("position", "raw"))
    words = words.select("doc_id", "position", _lower_ascii("raw").alias("word"))
    return saved(words.join(broadcast_if_small(marked), "word").select("term", "doc_id", "position"), "phrase-index")


def _windows(terms: DataFrame, frequency: DataFrame, window: int, rarest: int) -> DataFrame:
    """``(item_id, start, place, term)``: the ``rarest`` least frequent places of each window."""
    counted = terms.join(frequency, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    last = F.greatest(F.col("size") - window, F.lit(0))
    starts = F.sequence(F.greatest(F.col("place") - (window - 1), F.lit(0)), F.least("place", last))
    each = counted.select("item_id", "place", "term", "n", F.explode(starts).alias("start"))
    order = Window.partitionBy("item_id", "start").orderBy("n", "place")
    return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rarest).drop("rank", "n")


def phrase_matches(index: DataFrame, terms: DataFrame, window: int, rarest: int = 2) -> DataFrame:
    """Runs of words that documents share with passages: ``(doc_id, item_id, start, stop)``.

    ``terms`` is ``(item_id, place, term, size)``.  A run counts from ``window`` words on,
    or when it covers a passage of fewer words.  Positions are the document's, ``stop``
    exclusive.
    """
    frequency = index.where(F.col("term") != END).groupBy("term").agg(F.count("*").alias("n"))
    probes = materialize(_windows(terms, frequency, window, rarest))
    shifted = index.join(broadcast_if_small(probes.select("item_id", "place", "term").distinct()), "term")
    shifted = shifted.select("doc_id", "item_id", (F.col("position") - F.col("place")).alias("shift"), "place")
    met = shifted.groupBy("doc_id", "item_id", "shift").agg(F.collect_set("place").alias("places"))
    needed = probes.groupBy("item_id", "start").agg(F.collect_set("place").alias("needed"))
    needed = needed.groupBy("item_id").agg(F.collect_set("needed").alias("windows"), F.min(F.size("needed")).alias("least"))
    met = met.join(broadcast_if_small(needed), "item_id").where(F.size("places") >= F.col("least"))
    whole = F.exists("windows", lambda w: F.size(F.array_except(w, "places")) == 0)
    candidates = materialize(met.where(whole).select("doc_id", "item_id", "shift"))

    found = candidates.select("doc_id").distinct()
    postings = index.join(broadcast_if_small(found), "doc_id", "left_semi")
    expected = candidates.join(broadcast_if_small(terms), "item_id").select(
        "doc_id", "item_id", "shift", "place", "size", "term", (F.col("shift") + F.col("place")).alias("position")
    )
    same = expected.join(postings, ["doc_id", "position", "term"])
    line = Window.partitionBy("doc_id", "item_id", "shift").orderBy("place")
    # A repeated document has each posting several times: equal places get equal numbers.
    runs = same.withColumn("run", F.col("place") - F.dense_rank().over(line))
    runs = runs.groupBy("doc_id", "item_id", "shift", "run", "size").agg(
        F.min("position").alias("start"), (F.max("position") + 1).alias("stop")
    )
    return runs.where(F.col("stop") - F.col("start") >= F.least("size", F.lit(window))).select("doc_id", "item_id", "start", "stop")


def proximity_matches(index: DataFrame, terms: DataFrame, within: int) -> DataFrame:
    """``(doc_id, item_id)`` where all terms of a short passage stand within ``within`` words, in any order.

    The passage's rarest term is looked up first; the other terms are then sought around
    each of its postings.
    """
    frequency = index.where(F.col("term") != END).groupBy("term").agg(F.count("*").alias("n"))
    counted = terms.select("item_id", "term").distinct().join(frequency, "term", "left")
    order = Window.partitionBy("item_id").orderBy(F.coalesce("n", F.lit(0)), "term")
    ranked = counted.withColumn("rank", F.row_number().over(order)).select("item_id", "term", "rank")
    sizes = ranked.groupBy("item_id").agg(F.count("*").alias("needed"))
    anchors = index.join(broadcast_if_small(ranked.where("rank = 1").select("item_id", "term")), "term").join(sizes, "item_id")
    anchors = anchors.select("doc_id", "item_id", "needed", F.col("position").alias("anchor"))
    # A window of `within` words around the anchor starts at one of its `within` places before it.
    opened = anchors.select("*", F.explode(F.sequence(F.col("anchor") - (within - 1), "anchor")).alias("start"))
    others = index.join(broadcast_if_small(ranked), "term").select("doc_id", "item_id", "term", "position")
    others = others.select("doc_id", "item_id", "term", F.explode(F.sequence(F.col("position") - (within - 1), "position")).alias("start"))
    near = opened.select("doc_id", "item_id", "needed", "start").distinct().join(others.distinct(), ["doc_id", "item_id", "start"])
    near = near.groupBy("doc_id", "item_id", "start", "needed").agg(F.count("*").alias("n"))
    return near.where("n = needed").select("doc_id", "item_id").distinct()


def numbered_terms(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The vocabulary ``(word, term)`` of the passages, and their words as terms."""
    order = Window.orderBy("word")
    vocabulary = materialize(terms.select("word").distinct().select("word", F.row_number().over(order).cast("long").alias("term")))
    return vocabulary, materialize(terms.join(vocabulary, "word").drop("word"))


def contamination(docs: DataFrame, passages: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document repeats benchmark passages.

    Takes documents (``doc_id``, ``text``) and passages (``item_id``, ``text``).  A word is
    hit if it lies in ``window`` consecutive words of a passage, or in the whole of a
    passage that has fewer.  Returns per document: doc_id, n_words, n_hit, n_items,
    items_sha256 (of the matching item ids, sorted as strings and comma-joined) and
    contaminated.  Null and empty texts have no words; passages without words match
    nothing; rows that repeat both id and text count as one document.  Several texts under one
    id, or without an id, are looked for each; a passage without an id is not among the items.
    Other columns are ignored.
    """
    # Texts are looked up under numbers of their own, and named by their ids at the end.
    names = materialize(passages.where("text IS NOT NULL").select(F.xxhash64("text").alias("number"), "item_id").distinct())
    numbered = passages.select(F.xxhash64("text").alias("item_id"), "text").distinct()
    vocabulary, terms = numbered_terms(passage_terms(numbered))
    index = build_index(docs.select(row_key().alias("doc_id"), "text"), vocabulary)
    runs = materialize(phrase_matches(index, terms, window))
    hit = runs.select("doc_id", F.explode(F.sequence("start", F.col("stop") - 1)).alias("position"))
    hit = hit.distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    items = runs.select("doc_id", "item_id").distinct().join(broadcast_if_small(names.withColumnRenamed("item_id", "name")), F.col("item_id") == F.col("number"))
    items = items.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("name").cast("string"))).alias("items"))
    sizes = index.where(F.col("term") == END).groupBy("doc_id").agg(F.max("position").cast("long").alias("n_words"))
    joined = sizes.join(hit.join(items, "doc_id"), "doc_id", "left").withColumnRenamed("doc_id", "key")
    joined = docs.select("doc_id", row_key().alias("key")).distinct().join(joined, "key")
    listed = F.coalesce(F.array_join("items", ","), F.lit(""))
    return joined.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )

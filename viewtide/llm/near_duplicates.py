"""Near-duplicate documents by min-max hashing.

Every random permutation of the shingle space gives two signature values, the smallest
and the largest image of a document's shingles, so a signature needs half the hash
evaluations of plain MinHash.  Bands of the signature bring similar documents together;
each candidate pair is then confirmed on the full shingle sets.

Groups of copies never become all-pairs work:

* documents with equal shingle sets are one *class*, and only its first document is banded;
* within a bucket, every member is compared with two documents only: the bucket's first and
  one that differs from band to band;
* a member that this leaves apart from the bucket's first document is then compared with the
  whole group, block by block, so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from math import log

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.operators.sizing import broadcast_if_small
from viewtide.session import materialize, saved

#: 80 permutations give 160 values: 32 bands of 5.  Two documents of similarity 0.8 share
#: no band with a probability of 3 in a million.
PERMUTATIONS, BAND_ROWS = 80, 5
#: Candidates whose signatures agree on less than this share are dropped unread.  The share
#: of a pair at 0.8 has a standard deviation of 0.03.
LEAST_AGREEMENT = 0.64
#: Words whose hashes a task keeps, and shingles that it permutes at a time.
KNOWN_WORDS, BLOCK = 200_000, 2048
#: Documents on either side of a block of comparisons.
COMPARED_TOGETHER = 200

SKETCH = "n_shingles long, digest binary, signature binary, bands array<long>"


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, size: int, known: dict) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of a text.

    Words end at ASCII white space and ignore the case of A-Z.  A text of fewer words
    is one shingle; one without words has none.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = _mixed(mixed + hashes[i : len(words) - size + 1 + i])
    return np.unique(mixed)


@lru_cache(1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(7).integers(0, 2**32, (2, PERMUTATIONS), np.uint32)
    return draw[0] | np.uint32(1), draw[1]


def signature(sets: np.ndarray) -> np.ndarray:
    """Smallest, then largest image of a shingle set under each permutation."""
    factor, shift = _permutations()
    low, high = np.full(PERMUTATIONS, 2**32 - 1, np.uint32), np.zeros(PERMUTATIONS, np.uint32)
    short = (sets >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), BLOCK):
        image = short[start : start + BLOCK, None] * factor + shift
        np.minimum(low, image.min(axis=0), out=low)
        np.maximum(high, image.max(axis=0), out=high)
    return np.concatenate([low, high])


def _bands(values: np.ndarray) -> np.ndarray:
    rows = values.reshape(-1, BAND_ROWS).astype(np.uint64)
    key = np.arange(len(rows), dtype=np.uint64)
    for column in rows.T:
        key = _mixed(key + column)
    return key.astype(np.int64)


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Shingle count, digest of the shingle set, signature and band keys per document."""

    @F.pandas_udf(SKETCH)
    def sketches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _WordHashes()
        for batch in batches:
            rows = []
            for text in batch:
                sets = shingles(text, shingle_words, known)
                if len(sets):
                    values = signature(sets)
                    digest = blake2b(sets.tobytes(), digest_size=16).digest()
                    rows.append((len(sets), digest, values.astype(np.uint16).tobytes(), _bands(values)))
                else:
                    rows.append((0, None, None, None))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "signature", "bands"])

    return docs.select(F.col("doc_id").cast("long"), sketches("text").alias("sketch")).select("doc_id", "sketch.*")


def _agreement():
    """The share of equal values in two signatures."""

    @F.pandas_udf("double")
    def agreement(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(side), np.uint16).reshape(-1, 2 * PERMUTATIONS) for side in (left, right))
        return pd.Series((a == b).mean(axis=1))

    return agreement


def _similarity(shingle_words: int):
    """The percentage of their shingles that two texts share; equal first texts are read once."""

    @F.pandas_udf("double")
    def similarity(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known, last, first = _WordHashes(), None, np.empty(0, np.uint64)
        for left, right in pairs:
            found = []
            for a, b in zip(left, right, strict=True):
                if a != last:
                    last, first = a, shingles(a, shingle_words, known)
                second = shingles(b, shingle_words, known)
                common = len(np.intersect1d(first, second, assume_unique=True))
                found.append(100 * common / max(1, len(first) + len(second) - common))
            yield pd.Series(found, dtype=float)

    return similarity


def _compared(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(a, b, similarity)`` from the full texts, for the pairs whose signatures agree enough."""
    signed = sketches.select("doc_id", "signature")
    likely = materialize(
        pairs.join(signed.toDF("a", "sign_a"), "a")
        .join(signed.toDF("b", "sign_b"), "b")
        .where(_agreement()("sign_a", "sign_b") >= LEAST_AGREEMENT)
        .select("a", "b")
    )
    named = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(broadcast_if_small(named), "doc_id", "left_semi")
    texts = saved(texts.dropDuplicates(["doc_id"]), "near-duplicate-texts")
    both = likely.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
    return materialize(both.select("a", "b", _similarity(shingle_words)("text_a", "text_b").alias("similarity")))


def _links_in_blocks(members: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``(a, b)``: links between the documents of a group that stand apart and all of the group.

    ``members`` is ``(main, doc_id, own, apart, size_step)``; of several links between a document
    and another component ``own``, one is enough.  A document only meets those of its own and the
    neighbouring size steps, as all others differ too much in size.  Both sides are cut into
    blocks, and each task compares one block of documents apart with one block of the group, so
    tasks stay small whatever a group's size, and only links leave them.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        known, asked, found = _WordHashes(), rows[rows["asks"]], []
        others = rows[~rows["asks"]]
        sets = [shingles(text, shingle_words, known) for text in others["text"]]
        sizes, ids, owns = np.array([len(s) for s in sets], int), others["doc_id"].to_numpy(), others["own"].to_numpy()
        if len(sets):
            every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            for doc_id, own, text in zip(asked["doc_id"], asked["own"], asked["text"], strict=True):
                wanted = shingles(text, shingle_words, known)
                place = np.minimum(np.searchsorted(wanted, every), len(wanted) - 1)
                common = np.bincount(owner[wanted[place] == every], minlength=len(sets))
                linked = (100 * common >= percent * (len(wanted) + sizes - common)) & (owns != own)
                found += [(min(doc_id, x), max(doc_id, x)) for x in dict(zip(owns[linked], ids[linked], strict=True)).values()]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    columns = ["main", "doc_id", "own"]
    near = F.explode(F.sequence(F.col("size_step") - 1, F.col("size_step") + 1)).alias("size_step")
    sides = members.select(*columns, "size_step", F.lit(False).alias("asks")).union(
        members.where("apart").select(*columns, near, F.lit(True).alias("asks"))
    )
    groups = sides.groupBy("main", "size_step").agg(
        F.floor(F.count_if(~F.col("asks")) / COMPARED_TOGETHER + 1).alias("parts"),
        F.floor(F.count_if("asks") / COMPARED_TOGETHER + 1).alias("blocks"),
        (F.bool_or("asks") & ~F.bool_and("asks") & (F.min("doc_id") < F.max("doc_id"))).alias("compared"),
    )
    # Broadcast, as a third of all documents may be in one group.
    sized = sides.join(broadcast_if_small(materialize(groups.where("compared").drop("compared"))), ["main", "size_step"])
    one = lambda count: F.array(F.pmod(F.xxhash64("doc_id"), count))
    every = lambda count: F.sequence(F.lit(0).cast("long"), F.col(count) - 1)
    part = F.when(F.col("asks"), every("parts")).otherwise(one(F.col("parts")))
    block = F.when(F.col("asks"), one(F.col("blocks"))).otherwise(every("blocks"))
    blocks = sized.select(*columns, "size_step", "asks", F.explode(part).alias("part"), block.alias("block"))
    blocks = blocks.withColumn("block", F.explode("block"))
    blocks = materialize(blocks)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    texts = texts.join(broadcast_if_small(blocks.select("doc_id").distinct()), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return materialize(blocks.join(texts, "doc_id").groupBy("main", "size_step", "part", "block").applyInPandas(compare, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node that each linked node reaches.

    Labels spread over the links and then jump to the label of their label, so the
    number of steps grows with the logarithm of the longest chain.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("label")))
    total = None
    while True:
        now = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        spread = labels.join(near, labels.node == near.a).select("node", F.least("label", "near").alias("label"))
        roots = spread.select(F.col("node").alias("label"), F.col("label").alias("root"))
        labels = materialize(spread.join(roots, "label").select("node", F.least("label", "root").alias("label")))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that share at least ``percent`` % of their distinct word shingles.

    Takes ``doc_id`` and ``text`` and returns per document: doc_id, n_shingles,
    component_id (the smallest doc_id that its links reach) and kept (whether it is that
    document).  Null, empty and blank texts have no shingles and link with nothing;
    repeated rows of one id come back repeated.  A document without an id is only compared
    with equal texts, and is kept if there are none.  Other columns are ignored.
    """
    sketches = saved(sketch(docs, shingle_words), "near-duplicate-sketches")
    classes = sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    members = saved(
        sketches.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").drop("digest"),
        "near-duplicate-classes",
    )
    firsts = members.where("doc_id = first_id").select("doc_id").distinct()
    # Sizes of similar documents are at most one step apart; the surplus absorbs rounding.
    size_step = F.floor(F.ln("n_shingles") / log(1.0001 * 100 / percent)).alias("size_step")
    banded = saved(
        sketches.join(firsts, "doc_id", "left_semi").select("doc_id", size_step, F.explode("bands").alias("band")),
        "near-duplicate-bands",
    )
    # Each bucket compares its members with its first document and with one drawn by the band.
    drawn = F.min(F.col("doc_id").bitwiseXOR(F.col("band"))).bitwiseXOR(F.col("band"))
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), drawn.alias("drawn"))
    shared = saved(banded.join(buckets.where("first < last").drop("last"), "band"), "near-duplicate-buckets")
    pairs = shared.select("doc_id", F.explode(F.array("first", "drawn")).alias("other")).where("doc_id <> other")
    pairs = pairs.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()
    compared = _compared(pairs, sketches, docs, shingle_words)
    links = compared.where(F.col("similarity") >= percent)

    labels = components(links)
    placed = shared.join(labels.toDF("doc_id", "own"), "doc_id", "left").join(labels.toDF("first", "main"), "first", "left")
    own, main = F.coalesce("own", "doc_id"), F.coalesce("main", "first")
    placed = placed.where("doc_id <> first").select(main.alias("main"), "doc_id", own.alias("own"), (own != main).alias("apart"), "size_step")
    more = _links_in_blocks(materialize(placed.distinct()), docs, shingle_words, percent)
    if not more.isEmpty():
        labels = components(links.select("a", "b").union(more))
    reached = members.join(labels.toDF("first_id", "label"), "first_id", "left")
    component = F.coalesce("label", "first_id", "doc_id")
    return reached.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))

"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

Scores are exact inner products of whole numbers.  A component of many candidates is packed
into one wide integer, a field for each.  Multiplying it by the anchor's component multiplies
all fields at once, and the sum over the components holds every candidate's score.  Fields
must not borrow from each other, so all numbers are first shifted to be positive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import mul

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.session import saved

#: Candidates in one wide integer.
PACKED = 2048
#: Anchors and candidates that one task compares, and the parts that even a small table is cut into.
ANCHORS, CANDIDATES, LEAST_PARTS = 2048, 16_384, 16
#: Larger components could make a score too large for 64 bits.
LARGEST = 1 << 24


class PackedRows:
    """Vectors of whole numbers as one wide integer for each component."""

    def __init__(self, vectors: np.ndarray, largest: int):
        self.shift = largest
        shifted = vectors + largest
        self.sums = shifted.sum(axis=1)
        self.count = len(vectors)
        self.bytes = 4 if 4 * largest * largest * vectors.shape[1] < 1 << 32 else 8
        self.columns = [int.from_bytes(column.tobytes(), "little") for column in shifted.T.astype(f"<u{self.bytes}")]

    def scores(self, anchor: np.ndarray) -> np.ndarray:
        """The inner product of each vector with ``anchor``."""
        total = sum(map(mul, self.columns, (anchor + self.shift).tolist()))
        fields = np.frombuffer(total.to_bytes(self.count * self.bytes, "little"), f"<u{self.bytes}")
        return fields.astype(np.int64) - self.shift * (self.sums + anchor.sum())


def _scored(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[pd.Series, np.ndarray, np.ndarray, np.ndarray]]:
    """Each anchor with the ids, labels and scores of all rows, highest scores first.

    Only vectors of one length are compared.
    """
    rows, lengths = rows.sort_values("vec_id"), anchors["vector"].map(len)
    for length, own in rows.groupby(rows["vector"].map(len)):
        asked = anchors[lengths == length]
        if not len(asked) or not length:
            continue
        vectors = np.stack(own["vector"]).astype(np.int64)
        wanted = np.stack(asked["vector"]).astype(np.int64)
        largest = int(max(np.abs(vectors).max(), np.abs(wanted).max())) + 1
        packed = [PackedRows(vectors[s : s + PACKED], largest) for s in range(0, len(vectors), PACKED)]
        ids, labels = own["vec_id"].to_numpy(), own["label"].to_numpy()
        for anchor, vector in zip(asked.itertuples(), wanted, strict=True):
            scores = np.concatenate([part.scores(vector) for part in packed])
            order = np.argsort(-scores, kind="stable")
            yield anchor, ids[order], labels[order], scores[order]


def _in_blocks(anchors: DataFrame, rows: DataFrame, blocks: int, parts: int, compare: Callable, kind: str) -> DataFrame:
    """Compare all anchors with all rows, one block of either side at a time."""
    one = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    left = anchors.select("*", one(blocks).alias("block")).select("*", every(parts).alias("part"))
    right = rows.select("*", one(parts).alias("part")).select("*", every(blocks).alias("block"))
    return left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(compare, kind)


def components(embeddings: DataFrame, scale: int) -> DataFrame:
    """``(vec_id, label, vector)``: the rows that take part, with ``scale`` times each component rounded down."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / scale))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    # Of rows that repeat an id, the smallest counts.
    chosen = usable.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"))).alias("row"))
    return saved(chosen.select("vec_id", "row.*"), "embedding-components")


def hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256
) -> DataFrame:
    """Find rows of other labels whose score is between ``least`` and ``most`` % of a positive's.

    Takes ``vec_id, embedding, label``.  A row's score is its inner product with the anchor, in
    whole numbers of 1 / ``scale`` a component; higher scores come first, ties by smaller id.  An
    anchor's positives are its first ``positives`` other rows of the same label.  Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score, with
    at most ``negatives`` rows per anchor and positive.

    Rows take no part without an id or label, without a vector, or with a component that is null,
    not finite or beyond 65,536.  Vectors are compared with others of their length.  Of rows that
    repeat an id one counts.  Empty tables give no rows; other columns are ignored.
    """
    rows = components(embeddings, scale)
    anchors = saved(rows.where(is_anchor), "anchors")
    blocks, parts = anchors.count() // ANCHORS + 1, max(LEAST_PARTS, rows.count() // CANDIDATES)

    def nearest(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for anchor, ids, labels, scores in _scored(anchors, rows):
            own = np.flatnonzero((labels == anchor.label) & (ids != anchor.vec_id))[:positives]
            found += [(anchor.vec_id, *row) for row in zip(ids[own], scores[own], strict=True)]
        return pd.DataFrame(found, columns=["vec_id", "positive_id", "positive_score"])

    first = Window.partitionBy("vec_id").orderBy(F.desc("positive_score"), "positive_id")
    near = _in_blocks(anchors, rows, blocks, parts, nearest, "vec_id long, positive_id long, positive_score long")
    near = near.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= positives)
    pairs = near.groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = saved(anchors.join(pairs, "vec_id"), "anchors-with-positives")

    def below(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for anchor, ids, labels, scores in _scored(anchors, rows):
            other = labels != anchor.label
            ids, hundredfold = ids[other], 100 * scores[other]
            for pair in anchor.positives:
                score = pair["positive_score"]
                start = np.searchsorted(-hundredfold, -most * score, "left")
                stop = min(np.searchsorted(-hundredfold, -least * score, "right"), start + negatives)
                found += [(anchor.vec_id, pair["positive_id"], i, score, s // 100) for i, s in zip(ids[start:stop], hundredfold[start:stop], strict=True)]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    kind = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = _in_blocks(asked, rows, blocks, parts, below, kind)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

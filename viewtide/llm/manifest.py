"""A tamper-proof manifest of a dataset: a Merkle tree per source, and one over the sources.

Every row has a leaf digest.  Runs of three digests are hashed into one until a source has a
single digest left; the sources' digests are hashed into the dataset's root the same way.  A
row's proof holds the digests beside its path to the root.

Proofs are made for whole partitions of leaves.  A partition works out which digests it cannot
derive from its own leaves, fetches each of them once, derives all others, and only then
writes out the proofs of its leaves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.operators.sizing import broadcast_if_small
from viewtide.session import materialize, saved

#: Digests that are hashed into one.
FANOUT = 3
#: Leaves whose proofs are made together.
PARTITION = 2000
#: The number of the tree over the sources.
TOP = -1
#: Bits of ``monotonically_increasing_id`` that number the rows within a partition.
ROW_BITS = 33


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each as ``bytes:text``, or ``-`` for a null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, order: list[str], purpose: str) -> DataFrame:
    """``rows`` with ``number``, their place in the given order from 0, nulls first.

    Rows are sorted in ranges, and only the number of rows of each range is added up in one place.
    """
    mark = F.monotonically_increasing_id()
    ranged = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("mark", mark), purpose)
    ranged = ranged.withColumn("range", F.shiftright("mark", ROW_BITS))
    sizes = ranged.groupBy("range").agg(F.count("*").alias("n"))
    starts = materialize(sizes.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("first")))
    place = F.col("first") + F.col("mark").bitwiseAND((1 << ROW_BITS) - 1)
    return ranged.join(F.broadcast(starts), "range").withColumn("number", place).drop("range", "mark", "first")


def grow(nodes: DataFrame, widest: int) -> list[DataFrame]:
    """All levels of the trees above ``nodes``, these included.

    A level holds ``tree, place, digest`` and ``width``, the number of nodes that the tree has there.
    """
    levels = [nodes]
    while widest > 1:
        run = F.array_sort(F.collect_list(F.struct("place", "digest")))
        digest = F.sha2(F.array_join(F.transform(run, lambda node: node["digest"]), ""), 256)
        runs = levels[-1].where("width > 1").groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"))
        width = F.ceil(F.max("width") / FANOUT)
        levels.append(saved(runs.agg(digest.alias("digest"), width.alias("width")), "manifest-level"))
        widest = -(-widest // FANOUT)
    return levels


def _climb(places: Iterable[int], width: int) -> Iterator[tuple[int, int, list[int]]]:
    """``(level, width, places)`` of the nodes on the paths from some leaves to the root."""
    level, places = 0, sorted(set(places))
    yield level, width, places
    while width > 1:
        level, width, places = level + 1, -(-width // FANOUT), sorted({place // FANOUT for place in places})
        yield level, width, places


def _run(place: int, width: int) -> range:
    """The places that are hashed together with one of them."""
    first = place - place % FANOUT
    return range(first, min(first + FANOUT, width))


def missing(places: Iterable[int], width: int) -> Iterator[tuple[int, int]]:
    """The fewest nodes ``(level, place)`` that prove all the given leaves beside themselves."""
    for level, width, known in _climb(places, width):
        known = set(known)
        yield from ((level, place) for first in sorted({p - p % FANOUT for p in known}) for place in _run(first, width) if place not in known)


class Tree:
    """The part of a tree that a partition of leaves knows: the leaves, and what it has fetched."""

    def __init__(self, leaves: dict[int, str], fetched: dict[tuple[int, int], str], width: int):
        self.known = fetched | {(0, place): digest for place, digest in leaves.items()}
        self.levels = list(_climb(leaves, width))
        for (below, width, _), (level, _, places) in zip(self.levels, self.levels[1:]):
            for place in places:
                run = "".join(self.known[below, child] for child in _run(place * FANOUT, width))
                self.known[level, place] = sha256(run.encode()).hexdigest()
        self.root = self.known[self.levels[-1][0], 0]

    def proofs(self, beyond: list[dict]) -> dict[int, list[dict]]:
        """Each leaf's steps to the root, followed by the steps ``beyond`` it."""
        steps = {0: beyond}
        for level, width, places in reversed(self.levels[:-1]):
            above, steps = steps, {}
            for place in places:
                before, after = ("".join(self.known[level, p] for p in _run(place, width) if side(p)) for side in (place.__gt__, place.__lt__))
                steps[place] = [{"before": before, "after": after}, *above[place // FANOUT]]
        return steps


def _wanted(leaves: pd.DataFrame) -> pd.DataFrame:
    """The digests that a partition has to fetch, those of the tree over the sources included."""
    first, found = leaves.iloc[0], []
    for (tree, width), own in leaves.groupby(["tree", "width"]):
        found += [(tree, *node) for node in missing(own["place"], width)]
    found += [(TOP, *node) for node in missing(leaves["tree"], first["trees"])]
    return pd.DataFrame(found, columns=["tree", "level", "place"]).assign(partition=first["partition"])


def _proved(leaves: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
    """The leaves of a partition with their roots and proofs."""
    digests: dict[int, dict] = {}
    for tree, level, place, digest in zip(*(fetched[c] for c in ("tree", "level", "place", "digest")), strict=True):
        digests.setdefault(tree, {})[level, place] = digest
    parts = [(tree, width, own) for (tree, width), own in leaves.groupby(["tree", "width"])]
    trees = {tree: Tree(dict(zip(own["place"], own["leaf"], strict=True)), digests.get(tree, {}), width) for tree, width, own in parts}
    top = Tree({tree: grown.root for tree, grown in trees.items()}, digests.get(TOP, {}), leaves["trees"].iloc[0])
    beyond, found = top.proofs([]), []
    for tree, _, own in parts:
        steps = trees[tree].proofs(beyond[tree])
        found.append(own.assign(subroot=trees[tree].root, root=top.root, proof=own["place"].map(steps)))
    return pd.concat(found)[["doc_id", "leaf", "received", "subroot", "root", "proof"]]


def prove(leaves: DataFrame) -> DataFrame:
    """The proof of every leaf: ``(doc_id, leaf, received, subroot, root, proof)``.

    Takes ``doc_id, source, leaf`` and a digest ``received`` that is passed on.  ``proof`` holds a
    step per level: the digests ``before`` and ``after`` the node in its run, joined.
    """
    kind = leaves.schema["doc_id"].dataType
    # Ids travel as text: pandas would turn whole numbers beside a null into rounded ones.
    leaves = numbered(leaves.withColumn("key", F.col("doc_id").cast("string")), ["source", "doc_id", "leaf"], "manifest-leaves")
    sources = leaves.groupBy("source").agg(F.min("number").alias("start"), F.count("*").alias("width"))
    sources = materialize(numbered(sources, ["start"], "manifest-sources").withColumnRenamed("number", "tree"))
    count, widest = sources.agg(F.count("*"), F.max("width")).first()
    known = broadcast_if_small(sources.withColumnRenamed("source", "own"))
    placed = leaves.join(known, F.col("source").eqNullSafe(F.col("own"))).select(
        F.floor(F.col("number") / PARTITION).alias("partition"), F.lit(count).alias("trees"), "tree", "width",
        (F.col("number") - F.col("start")).alias("place"), F.col("key").alias("doc_id"), "leaf", "received",
    )
    levels = grow(placed.select("tree", "place", F.col("leaf").alias("digest"), "width"), widest or 0)
    roots = [level.where("width = 1").select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), "digest", F.lit(count).alias("width")) for level in levels]
    top = roots[0]
    for more in roots[1:]:
        top = top.union(more)
    nodes = None
    for tier in (levels, grow(saved(top, "manifest-subroots"), count)):
        for height, level in enumerate(tier):
            own = level.select("tree", F.lit(height).alias("level"), "place", "digest")
            nodes = own if nodes is None else nodes.union(own)

    places = placed.select("partition", "trees", "tree", "width", "place")
    wanted = saved(places.groupBy("partition").applyInPandas(_wanted, "tree long, level int, place long, partition long"), "manifest-wanted")
    fetched = saved(nodes.join(broadcast_if_small(wanted), ["tree", "level", "place"]), "manifest-fetched")
    found = "doc_id string, leaf string, received string, subroot string, root string, proof array<struct<before: string, after: string>>"
    proved = placed.groupBy("partition").cogroup(fetched.groupBy("partition")).applyInPandas(_proved, found)
    return proved.withColumn("doc_id", F.col("doc_id").cast(kind))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def audit(docs: DataFrame, received: str = "received") -> DataFrame:
    """Check every text as received against the manifest of the original documents.

    Takes ``doc_id, source, lang, n_chars, text`` and the column of received texts.  Returns
    doc_id, leaf, subroot (of the source), root, proof_sha256 (of all digests in the proof),
    folded_root (from the received text and the proof) and verified: whether that is the root.

    Null values have an encoding of their own, unlike that of empty texts; a null source is a
    source.  Repeated rows are leaves of their own.  An empty table gives no rows, and other
    columns are ignored.
    """
    digest = lambda text: leaf_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)])
    proved = prove(docs.select("doc_id", "source", digest("text").alias("leaf"), digest(received).alias("received")))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    proved = proved.withColumn("folded_root", folded_root(F.col("received"), F.col("proof")))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )

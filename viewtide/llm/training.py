"""Learning from all rows of a table, by tasks that work side by side.

Rows are dealt to learners, each with a bounded amount of text.  The first learner works alone and
gives the network its shape.  In each round after that many more learners go on from the network
so far, and what they found is merged.  Every row belongs to one learner, so every row is learnt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: By how much the number of learners grows with each round.
GROWTH = 8
#: Arrays that one task adds up, and how they are passed on.
ADDED_TOGETHER, FOUND = 8, "place long, found binary"


def deal(docs: DataFrame, share: int) -> tuple[DataFrame, int]:
    """``docs`` with a ``learner`` for each row, and the number of learners; each gets about ``share`` bytes of ``text``."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    count = -(-size // share) or 1
    return docs.withColumn("learner", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count))), count


def rounds(count: int) -> Iterator[tuple[int, int]]:
    """The first and last learner of each round."""
    first, end = 0, 1
    while first < count:
        yield first, min(end, count) - 1
        first, end = end, end * GROWTH


def summed(dealt: DataFrame, work: Callable[[pd.DataFrame], np.ndarray], learners: int = 64, order: Sequence[str] = ("doc_id", "text")) -> np.ndarray | None:
    """The sum of what ``work`` finds in the rows of each learner; None without rows.

    ``learners`` tells about how many there are.  Each gets its rows sorted by ``order``.
    """

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        result = work(rows.sort_values(list(order), ignore_index=True))
        return pd.DataFrame({"place": rows["learner"].iloc[:1].tolist(), "found": [result.astype(np.float64).tobytes()]})

    return _total(dealt.groupBy("learner").applyInPandas(found, FOUND), learners)


def summed_in_place(rows: DataFrame, work: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray | None:
    """As ``summed``, for work that can be done on any few rows at a time; no row is moved."""

    def found(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(work(part).astype(np.float64) for part in parts if len(part))
        if np.ndim(total):
            yield pd.DataFrame({"place": [TaskContext.get().partitionId()], "found": [total.tobytes()]})

    return _total(rows.mapInPandas(found, FOUND), 64)


def _total(found: DataFrame, count: int) -> np.ndarray | None:
    """The sum of about ``count`` arrays, a few of which meet in a task, until one is left for the driver.

    Only DataFrame steps with a shuffle between them are used: a step on an RDD would run a second
    Python process beside the one that learns, and both stay in memory.
    """

    def added(place: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(map(np.frombuffer, rows.sort_values("place")["found"]))
        return pd.DataFrame({"place": place, "found": [total.tobytes()]})

    while count > 1:
        count = -(-count // ADDED_TOGETHER)
        found = found.groupBy(F.pmod("place", F.lit(count))).applyInPandas(added, FOUND)
    arrays = [np.frombuffer(row["found"]) for row in sorted(found.collect())]
    return sum(arrays) if arrays else None


def batches(draw: np.random.Generator, rows: np.ndarray, size: int, steps: int) -> np.ndarray:
    """``steps`` batches of ``size`` rows: all rows in random order, then all again."""
    order = [draw.permutation(rows) for _ in range(-(-steps * size // len(rows)))]
    return np.concatenate(order)[: steps * size].reshape(steps, size)

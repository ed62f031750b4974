"""Scoring documents by masked pseudo-likelihood.

A small network predicts every word from the two words on either side of it.  The sum of
the log-probabilities that it gives to a document's own words is the document's score:
fluent text scores high, text that surprises at every word scores low.

The vocabulary holds the corpus's most frequent words and, for all others, buckets.  A
bucket's probability is split among its words by how often each stands in the corpus.

Every task trains a copy of the network on its own documents; the copies are averaged, weighted
by what they have seen.  Gradients are summed over a batch, so the rate is small: ten times as
much would leave the network worse than plain word frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, pairwise, repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.llm.common import WORD_BREAK, row_key
from viewtide.session import materialize, saved

#: A word is predicted in two steps: its class, then its place in the class.
CLASSES = MEMBERS = 64
FREQUENT, RARE = 3072, CLASSES * MEMBERS - 3072
REACH, HIDDEN = 2, 8
OFFSETS = [o for o in range(-REACH, REACH + 1) if o]
#: Stands for the space before and after a text.
EDGE = CLASSES * MEMBERS
#: Words that are scored, and predictions that are learnt, at a time.
BLOCK, BATCH = 16_384, 2048
#: A task with fewer words learns them again, in small batches, until it has learnt so many.
LEAST_LEARNT, SMALL_BATCH = 16 * BATCH, 256
#: Pieces in which networks are averaged, and networks that one task adds up.
PIECES, ADDED_TOGETHER = 16, 64


def numbered(words: list[bytes], frequent: dict[bytes, int]) -> np.ndarray:
    """The numbers of words: by rank for frequent ones, by hash for the others."""
    found = np.fromiter(map(frequent.get, words, repeat(-1)), np.int64, len(words))
    rare = found < 0
    found[rare] = FREQUENT + np.fromiter(map(crc32, compress(words, rare.tolist())), np.int64) % RARE
    return found


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _each_word(texts: DataFrame, *keys: str) -> DataFrame:
    return texts.select(*keys, F.explode(F.split("text", WORD_BREAK)).alias("word")).where("word <> ''")


def vocabulary(texts: DataFrame) -> tuple[dict[bytes, int], np.ndarray, DataFrame, DataFrame]:
    """Numbers of the frequent words, each number's count in the corpus, and all words' counts.

    ``texts`` are in lower case.  The counts come as two tables ``(word, n)``: frequent words and the rest.
    """
    counts = saved(_each_word(texts).groupBy("word").agg(F.count("*").alias("n")), "word-counts")
    top = materialize(counts.orderBy(F.desc("n"), "word").limit(FREQUENT))
    rows = sorted(top.collect(), key=lambda row: (-row["n"], row["word"].encode()))
    rest = counts.join(F.broadcast(top.select("word")), "word", "left_anti")
    seen = np.zeros(CLASSES * MEMBERS)
    seen[: len(rows)] = [row["n"] for row in rows]
    for row in rest.groupBy((F.crc32("word") % RARE).alias("bucket")).agg(F.sum("n").alias("n")).collect():
        seen[FREQUENT + row["bucket"]] = row["n"]
    return {row["word"].encode(): i for i, row in enumerate(rows)}, seen, top, rest


def rare_word_counts(texts: DataFrame, top: DataFrame, rest: DataFrame) -> DataFrame:
    """``(print, log_n)``: the mean log count of the words in each text that are not in ``top``.

    A mean, as it stays the same where rows are repeated.  Words meet their counts by their
    hashes, which are shorter to send and faster to sort.
    """
    number = F.xxhash64("word").alias("word")
    rare = _each_word(texts, "print").select("print", number).join(F.broadcast(top.select(number)), "word", "left_anti")
    # Most words stand in the corpus once; they add nothing and need no partner.
    known = rest.where("n > 1").select(number, F.ln("n").alias("log_n"))
    found = rare.join(known, "word", "left").groupBy("print")
    return found.agg(F.avg(F.coalesce("log_n", F.lit(0.0))).alias("log_n"))


def fresh_network(seen: np.ndarray) -> list[np.ndarray]:
    """Parameters that predict each word by its frequency alone."""
    draw, counts = np.random.default_rng(2), (seen + 0.1).reshape(CLASSES, MEMBERS)
    shapes = (len(OFFSETS), EDGE + 1, HIDDEN), (HIDDEN, CLASSES), (CLASSES, HIDDEN, MEMBERS)
    network = [draw.normal(0, 0.05, shape) for shape in shapes]
    network += [np.log(counts.sum(axis=1) / counts.sum()), np.log(counts / counts.sum(axis=1, keepdims=True))]
    return [part.astype(np.float32) for part in network]


def _with_one(hidden: np.ndarray) -> np.ndarray:
    """A column of ones added, which takes the bias below the weights."""
    found = np.ones((len(hidden), hidden.shape[1] + 1), hidden.dtype)
    found[:, :-1] = hidden
    return found


def _log_share(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log-softmax of one column per row."""
    own = np.minimum(x, 60, out=x)[np.arange(len(x)), chosen]
    return own - np.log(np.exp(x, out=x) @ np.ones(x.shape[1], x.dtype))


def _errors(x: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Softmax less 1 in the chosen column of each row, as an array and what its rows are to be multiplied by.

    The factors go into narrower arrays later, which is less work than to divide this one.
    """
    np.exp(np.minimum(x, 60, out=x), out=x)
    total = x @ np.ones(x.shape[1], x.dtype)
    x[np.arange(len(x)), chosen] -= total
    return x, 1 / total


def _hidden(network: list[np.ndarray], around: np.ndarray) -> np.ndarray:
    hidden = network[0][0].take(around[0], axis=0)
    for table, column in zip(network[0][1:], around[1:], strict=True):
        hidden += table.take(column, axis=0)
    return np.tanh(hidden, out=hidden)


def _by_class(numbers: np.ndarray) -> np.ndarray:
    """The order that puts words of one class next to each other."""
    return np.argsort((numbers // MEMBERS).astype(np.int16), kind="stable")


def _spans(numbers: np.ndarray) -> list[tuple[int, slice]]:
    """For words in that order: each class among them, and where it stands."""
    ends = np.bincount(numbers // MEMBERS, minlength=CLASSES).cumsum().tolist()
    return [(c, slice(start, end)) for c, (start, end) in enumerate(pairwise([0, *ends])) if start < end]


def _class_outputs(network: list[np.ndarray], hidden: np.ndarray) -> np.ndarray:
    """Outputs for all classes; ``hidden`` has its column of ones."""
    return hidden @ np.vstack([network[1], network[3]])


def _member_outputs(network: list[np.ndarray], hidden: np.ndarray, spans: list[tuple[int, slice]]) -> np.ndarray:
    """Outputs for the places within each word's own class."""
    weights, x = np.concatenate([network[2], network[4][:, None]], axis=1), np.empty((len(hidden), MEMBERS), hidden.dtype)
    for c, rows in spans:
        np.matmul(hidden[rows], weights[c], out=x[rows])
    return x


def _padded(doc: np.ndarray) -> np.ndarray:
    edge = np.full(REACH, EDGE)
    return np.concatenate([edge, doc, edge])


def _around(padded: np.ndarray, places: np.ndarray) -> np.ndarray:
    return np.stack([padded[places + REACH + offset] for offset in OFFSETS])


def log_probabilities(network: list[np.ndarray], around: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Log-probability of each word given the words around it."""
    order = _by_class(numbers)
    numbers, hidden, found = numbers[order], _with_one(_hidden(network, around.take(order, axis=1))), np.empty(len(order), np.float32)
    own_class = _log_share(_class_outputs(network, hidden), numbers // MEMBERS)
    found[order] = own_class + _log_share(_member_outputs(network, hidden, _spans(numbers)), numbers % MEMBERS)
    return found


def learn(network: list[np.ndarray], around: np.ndarray, numbers: np.ndarray, rate: float) -> None:
    """One step of gradient descent on a batch."""
    tables, to_class, to_member, class_bias, member_bias = network
    order = _by_class(numbers)
    around, numbers = around.take(order, axis=1), numbers[order]
    inner, spans = _hidden(network, around), _spans(numbers)
    hidden = _with_one(inner)
    member_error, member_factor = _errors(_member_outputs(network, hidden, spans), numbers % MEMBERS)
    error, factor = _errors(_class_outputs(network, hidden), numbers // MEMBERS)
    back = error @ to_class.T * factor[:, None]
    change = (hidden * (rate * factor)[:, None]).T @ error
    to_class -= change[:-1]
    class_bias -= change[-1]
    scaled, from_member = hidden * (rate * member_factor)[:, None], np.empty_like(back)
    changes = np.zeros((CLASSES, HIDDEN + 1, MEMBERS), hidden.dtype)
    for c, rows in spans:
        own = member_error[rows]
        np.matmul(own, to_member[c].T, out=from_member[rows])
        np.matmul(scaled[rows].T, own, out=changes[c])
    to_member -= changes[:, :-1]
    member_bias -= changes[:, -1]
    back += from_member * member_factor[:, None]
    back *= rate * (1 - inner**2)
    # NumPy adds up repeated places fastest in one dimension, and two numbers at a time as a complex one.
    first = (around + (EDGE + 1) * np.arange(len(OFFSETS))[:, None]).ravel() * (HIDDEN // 2)
    flat, pairs = tables.reshape(-1).view(np.complex64), back.view(np.complex64)
    for k in range(HIDDEN // 2):
        np.subtract.at(flat[k:], first, np.tile(pairs[:, k], len(OFFSETS)))


def _averaged(docs: DataFrame, frequent: dict[bytes, int], network: list[np.ndarray], every: int, rate: float) -> list[np.ndarray]:
    """Train a copy of the network per task and average the copies."""
    shared = docs.sparkSession.sparkContext.broadcast((frequent, network))

    def trained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, network = shared.value
        own, learnt, waiting, count, first_ones = [part.copy() for part in network], 0, [], 0, []
        for batch in batches:
            for text in batch["text"]:
                doc = numbered(_words(text), frequent)
                padded, first = _padded(doc), learnt % every
                learnt += len(doc)
                for start in range(first, len(doc), BLOCK * every):
                    places = np.arange(start, min(start + BLOCK * every, len(doc)), every)
                    waiting.append((_around(padded, places), doc[places]))
                    count += len(places)
                    if learnt < LEAST_LEARNT:
                        first_ones.append(waiting[-1])
                    if count >= BATCH:
                        around, wanted = (np.concatenate(part, axis=-1) for part in zip(*waiting, strict=True))
                        whole = count - count % BATCH
                        for s in range(0, whole, BATCH):
                            learn(own, around[:, s : s + BATCH], wanted[s : s + BATCH], rate)
                        waiting, count = [(around[:, whole:], wanted[whole:])], count - whole
        if count:
            learn(own, *(np.concatenate(part, axis=-1) for part in zip(*waiting, strict=True)), rate)
        if 0 < learnt < LEAST_LEARNT:
            around, wanted = (np.concatenate(part, axis=-1) for part in zip(*first_ones, strict=True))
            for start in [*range(0, len(wanted), SMALL_BATCH)] * (LEAST_LEARNT // learnt):
                learn(own, around[:, start : start + SMALL_BATCH], wanted[start : start + SMALL_BATCH], rate)
        if learnt:
            flat = np.concatenate([part.ravel() for part in own]) * float(learnt)
            parts = [part.astype(np.float32).tobytes() for part in np.array_split(flat, PIECES)]
            slot = TaskContext.get().partitionId() // ADDED_TOGETHER
            yield pd.DataFrame({"slot": slot, "piece": range(PIECES), "learnt": float(learnt), "sums": parts})

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(part, np.float32).astype(float) for part in rows["sums"]).astype(np.float32).tobytes()
        return pd.DataFrame({"slot": [0], "piece": rows["piece"].iloc[:1].tolist(), "learnt": [rows["learnt"].sum()], "sums": [total]})

    kind = "slot int, piece int, learnt double, sums binary"
    sums = docs.mapInPandas(trained, kind).groupBy("slot", "piece").applyInPandas(added, kind)
    rows = sorted(sums.groupBy("piece").applyInPandas(added, kind).collect(), key=lambda row: row["piece"])
    if not rows:
        return network
    flat = np.concatenate([np.frombuffer(row["sums"], np.float32) / row["learnt"] for row in rows]).astype(np.float32)
    ends = np.cumsum([part.size for part in network])[:-1]
    return [part.reshape(old.shape) for part, old in zip(np.split(flat, ends), network, strict=True)]


def pseudo_likelihood(docs: DataFrame, rounds: int = 1, every: int = 1, rate: float = 0.005) -> DataFrame:
    """Score every document by how well its words follow from the words around them.

    Takes ``doc_id`` and ``text``; the network is trained on these documents themselves, on
    every word or on one in ``every`` of each.  Returns doc_id, n_words, log_likelihood (summed over all
    words, case ignored) and mean_log_likelihood (null without words).  Null and empty texts
    have no words and a log_likelihood of 0.  Repeated rows come back repeated.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
    frequent, seen, top, rest = vocabulary(texts)
    network = fresh_network(seen)
    for turn in range(rounds):
        network = _averaged(texts.select("text"), frequent, network, every, rate / (1 + turn))
    whole = np.where(np.arange(len(seen)) < FREQUENT, 0, np.log(np.maximum(seen, 1)))
    shared = docs.sparkSession.sparkContext.broadcast((frequent, network, whole))

    @F.pandas_udf("n_words long, rare long, sums double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        frequent, network, whole = shared.value
        for batch in batches:
            (sizes, rare), sums, waiting, count = np.zeros((2, len(batch)), np.int64), np.zeros(len(batch)), [], 0
            for i, text in enumerate(batch):
                doc = numbered(_words(text), frequent)
                sizes[i], rare[i], padded = len(doc), np.count_nonzero(doc >= FREQUENT), _padded(doc)
                for s in range(0, len(doc), BLOCK):
                    places = np.arange(s, min(s + BLOCK, len(doc)))
                    waiting.append((_around(padded, places), doc[places], np.full(len(places), i)))
                    count += len(places)
                if waiting and (count >= BLOCK or i == len(batch) - 1):
                    around, wanted, owner = (np.concatenate(part, axis=-1) for part in zip(*waiting, strict=True))
                    sums += np.bincount(owner, log_probabilities(network, around, wanted) - whole[wanted], len(batch))
                    waiting, count = [], 0
            yield pd.DataFrame({"n_words": sizes, "rare": rare, "sums": sums})

    texts = texts.withColumn("print", row_key())
    found = texts.select("doc_id", "print", scored("text").alias("score")).select("doc_id", "print", "score.*").alias("found")
    counts = rare_word_counts(texts, top, rest).alias("counts")
    same = F.col("found.print") == F.col("counts.print")
    total = F.col("sums") + F.col("rare") * F.coalesce("log_n", F.lit(0.0))
    found = found.join(counts, same, "left").select("found.doc_id", "n_words", total.alias("log_likelihood"))
    return found.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))

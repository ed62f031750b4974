"""A convolutional text classifier for toxic documents, trained in numpy.

Words are embedded by hashing: a word's vector is the sum of the vectors of the whole word
and of its first four and five letters.  Filters over one, two and three words slide over
the whole text, the largest answer of each filter counts, and a linear layer turns these
into a score.

Training starts from random vectors and reads every labelled text in excerpts.  In a whole text the
same few words would always give the largest answers, and the others would never learn.  A fifth of
the texts is held back to place the scores, and a threshold for each language, on texts the network
doesn't know.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.llm.common import labelled
from viewtide.llm.training import batches, deal, rounds, summed

BUCKETS, SIZE, WIDTHS, FILTERS = 1 << 16, 8, (1, 2, 3), 8
WORD = re.compile(r"\w+")
#: Words that are scored at a time; longer texts are scored in overlapping pieces.
PIECE = 100_000
#: Words in an excerpt, excerpts that are learnt at a time, and the toxic documents for which a language gets a threshold.
EXCERPT, BATCH, LEAST_TOXIC = 128, 64, 10
#: Bytes of text that one task learns from.
SHARE = 16 << 20


def word_buckets(word: str) -> tuple[int, int, int]:
    parts = (word, word[:4], word[:5])
    return tuple(crc32(part.encode("utf-8", "replace"), seed) % BUCKETS for seed, part in enumerate(parts))


def _read(texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray]:
    """Each text as numbers of distinct words, and the buckets of those words."""
    known: dict[str, int] = {}
    docs = [np.array([known.setdefault(w, len(known)) for w in WORD.findall((text or "").lower())], np.int32) for text in texts]
    # One number after the other, as a list of them all would take more memory than the texts.
    buckets = chain.from_iterable(map(word_buckets, known))
    return docs, np.fromiter(buckets, np.int32, 3 * len(known)).reshape(-1, 3)


@dataclass
class ConvolutionalScorer:
    """Embeddings, one filter matrix per place in a window, and the linear layer.

    ``moved`` holds the sum of squared slopes of each part, by which its steps shrink.
    """

    embeddings: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray
    moved: list[np.ndarray]

    @classmethod
    def fresh(cls) -> ConvolutionalScorer:
        draw, count = np.random.default_rng(3), len(WIDTHS) * FILTERS
        embeddings = draw.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
        filters = [draw.normal(0, 0.5, (SIZE, FILTERS)).astype(np.float32) for width in WIDTHS for _ in range(width)]
        weights = np.where(np.arange(count) % 2, -0.3, 0.3).astype(np.float32)
        parts = filters, np.zeros(count, np.float32), weights, np.zeros(1, np.float32)
        return cls(embeddings, *parts, [np.full(p.shape, 1e-6, np.float32) for p in (*filters, *parts[1:], embeddings)])

    @property
    def parts(self) -> list[np.ndarray]:
        return [*self.filters, self.bias, self.weights, self.intercept, self.embeddings]

    def peaks(self, doc: np.ndarray, vectors: list[np.ndarray]) -> np.ndarray:
        """The largest answer of each filter over a text; 0 for filters wider than it."""
        best, place = [], 0
        for width in WIDTHS:
            count = len(doc) - width + 1
            if count < 1:
                best.append(np.zeros(FILTERS, np.float32))
            else:
                answers = vectors[place][doc[:count]]
                for k in range(1, width):
                    answers = answers + vectors[place + k][doc[k : count + k]]
                best.append(answers.max(axis=0))
            place += width
        return np.concatenate(best)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Scores from 0 to 1; a text without words gets the score of no evidence."""
        docs, buckets = _read(texts)
        words = self.embeddings[buckets].sum(axis=1)
        vectors = [words @ place for place in self.filters]
        step, count = PIECE - max(WIDTHS) + 1, len(WIDTHS) * FILTERS
        peaks = np.zeros((len(docs), count), np.float32)
        for i, doc in enumerate(docs):
            if len(doc):
                peaks[i] = np.max([self.peaks(doc[s : s + PIECE], vectors) for s in range(0, max(1, len(doc) - 2), step)], axis=0)
        return _logistic(np.maximum(peaks + self.bias, 0) @ self.weights + self.intercept)

    def slopes(self, words: np.ndarray, buckets: np.ndarray, labels: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Slopes of the mean logistic loss: for filters, bias, weights and intercept, then buckets and theirs.

        ``words`` holds an excerpt in each row, as rows of ``buckets``; -1 fills up short ones.
        """
        vectors = self.embeddings[buckets[words]].sum(axis=2) * (words >= 0)[..., None]
        rows, peaks, places, first = np.arange(len(words))[:, None], [], [], 0
        for width in WIDTHS:
            count = words.shape[1] - width + 1
            answers = sum(vectors[:, k : count + k] @ self.filters[first + k] for k in range(width))
            places.append(answers.argmax(axis=1))
            peaks.append(np.take_along_axis(answers, places[-1][:, None], 1)[:, 0])
            first += width
        active = np.maximum(np.concatenate(peaks, axis=1) + self.bias, 0)
        error = (_logistic(active @ self.weights + self.intercept) - labels) / len(words)
        back, filters, used, pulls, first = error[:, None] * self.weights * (active > 0), [], [], [], 0
        for group, width in enumerate(WIDTHS):
            own = back[:, group * FILTERS : (group + 1) * FILTERS]
            for k in range(width):
                at = places[group] + k
                filters.append(np.einsum("bfs,bf->sf", vectors[rows, at], own))
                used.append(words[rows, at].ravel())
                pulls.append((own[..., None] * self.filters[first + k].T).reshape(-1, SIZE))
            first += width
        used, pulls = np.concatenate(used), np.concatenate(pulls)
        known, inverse = np.unique(buckets[used[used >= 0]], return_inverse=True)
        sums = np.zeros(len(known) * SIZE)
        cells = inverse.reshape(-1, 1) * SIZE + np.arange(SIZE)
        np.add.at(sums, cells.ravel(), np.repeat(pulls[used >= 0], buckets.shape[1], axis=0).ravel())
        return [*filters, back.sum(axis=0), active.T @ error, error.sum(keepdims=True)], known, sums.reshape(-1, SIZE)

    def learn(self, docs: list[np.ndarray], buckets: np.ndarray, labels: np.ndarray, steps: int, rate: float) -> None:
        """Adaptive gradient descent on all excerpts, half of each batch from toxic documents.

        Takes more than ``steps`` if there are more excerpts.  One that comes again is moved a little
        and loses half of its words, so that the network learns the others too.
        """
        draw, (*small, embeddings), (*moved, moved_words) = np.random.default_rng(5), self.parts, self.moved
        owner = np.repeat(np.arange(len(docs)), [-(-len(doc) // EXCERPT) for doc in docs])
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        kinds = [np.flatnonzero(labels[owner] == kind) for kind in (0, 1)]
        steps, seen = max(steps, -(-max(map(len, kinds)) // (BATCH // 2))), np.zeros(len(owner), bool)
        for chosen in np.hstack([batches(draw, kind, BATCH // 2, steps) for kind in kinds]):
            words = np.full((BATCH, EXCERPT), -1)
            for row, i in zip(words, chosen, strict=True):
                doc = docs[owner[i]]
                shift = draw.integers(-EXCERPT // 2, EXCERPT // 2 + 1) if seen[i] else 0
                start = max(0, min(place[i] * EXCERPT + shift, len(doc) - EXCERPT))
                part = doc[start : start + EXCERPT]
                row[: len(part)] = np.where(seen[i] & (draw.random(len(part)) < 0.5), -1, part)
                seen[i] = True
            slopes, known, pulls = self.slopes(words, buckets, labels[owner[chosen]])
            for part, total, slope in zip(small, moved, slopes, strict=True):
                total += slope**2
                part -= (rate * slope / np.sqrt(total)).astype(np.float32)
            moved_words[known] += pulls**2
            embeddings[known] -= rate * pulls / np.sqrt(moved_words[known])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(texts: list[str | None], labels: np.ndarray, steps: int = 800, rate: float = 0.05, start: ConvolutionalScorer | None = None) -> ConvolutionalScorer:
    """Fit the network to texts and labels (0 or 1); it stays as it starts unless there are both."""
    model = deepcopy(start) if start else ConvolutionalScorer.fresh()
    docs, buckets = _read(texts)
    kept, labels = np.array([len(doc) > 0 for doc in docs], bool), np.asarray(labels, float)
    if steps and len(set(labels[kept])) == 2:
        model.learn([doc for doc in docs if len(doc)], buckets, labels[kept], steps, rate)
    return model


def _flat(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([part.ravel() for part in parts]).astype(float)


def train_on_all(docs: DataFrame) -> ConvolutionalScorer:
    """Fit the network to all of ``docs`` (``doc_id``, ``text``, ``label``), by many tasks.

    The networks of a round are merged part by part: who learnt more about a word counts more.
    If there was nothing to learn, all texts get the score of no evidence.
    """
    model, spark, trained = ConvolutionalScorer.fresh(), docs.sparkSession, False
    dealt, count = deal(docs.select("doc_id", "text", "label"), SHARE)
    for first, last in rounds(count):
        shared = spark.sparkContext.broadcast(model)

        def progress(rows: pd.DataFrame, shared=shared) -> np.ndarray:
            start = shared.value
            found = train(list(rows["text"]), rows["label"].to_numpy(), start=start)
            learnt = _flat(found.moved) - _flat(start.moved)
            return np.concatenate([learnt * (_flat(found.parts) - _flat(start.parts)), learnt, [learnt.any()]])

        total = summed(dealt.where(F.col("learner").between(first, last)), progress, last - first + 1)
        if total is None or not total[-1]:
            continue
        trained, (steps, learnt) = True, np.split(total[:-1], 2)
        ends = np.cumsum([part.size for part in model.parts])[:-1]
        steps = np.divide(steps, learnt, out=np.zeros_like(steps), where=learnt > 0)
        for parts, changes in ((model.parts, steps), (model.moved, learnt / total[-1])):
            for part, change in zip(parts, np.split(changes, ends), strict=True):
                part += change.reshape(part.shape).astype(np.float32)
    if not trained:
        model.weights[:] = 0
    return model


def best_threshold(scores: np.ndarray, labels: np.ndarray, usual: float, counts: np.ndarray | None = None) -> float:
    """The threshold with the fewest mistakes: of several, the middle of the range nearest to the usual one.

    ``counts`` tells how many documents have each score and label; one if it is missing.
    """
    if len(set(labels)) < 2:
        return usual
    steps, place = np.unique(scores, return_inverse=True)
    counts = np.ones(len(scores)) if counts is None else counts
    clean, toxic = (np.bincount(place, counts * (labels == kind), len(steps)) for kind in (0, 1))
    # Mistakes when all from place i on are called toxic, and the scores on either side of that place.
    wrong = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
    middles = (np.concatenate([[steps[0]], steps]) + np.concatenate([steps, [steps[-1] + 1e-6]])) / 2
    best = middles[wrong == wrong.min()]
    return float(best[np.abs(best - usual).argmin()])


def fit(docs: DataFrame, labels: DataFrame, in_fold: Column, usual: float = 0.7) -> tuple[ConvolutionalScorer, dict[str, float]]:
    """Train on all labelled documents but a fifth, which is held back.

    Scores are shifted so that ``usual`` parts the held-back documents best; each language with
    enough of them gets a threshold of its own.  Held-back documents are counted by score, to two
    places of its logit, so only these counts reach the driver.
    """
    known, back = labelled(docs.select("doc_id", "text", "lang"), labels, "toxic", in_fold), F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    model = train_on_all(known.where(~back))
    score = F.least(F.greatest(toxicity_score(model, "text", docs.sparkSession), F.lit(1e-9)), F.lit(1 - 1e-9))
    held = known.where(back).select("lang", "label", score.alias("score")).withColumn("score", F.round(F.log(F.col("score") / (1 - F.col("score"))), 2))
    held = held.groupBy("lang", "label", "score").count().toPandas()
    logit = np.log(usual / (1 - usual))
    columns = lambda rows: (rows["score"].to_numpy(float), rows["label"].to_numpy())
    shift = logit - best_threshold(*columns(held), logit, held["count"].to_numpy())
    model.intercept += np.float32(shift)
    held["score"], thresholds = _logistic(held["score"].to_numpy(float) + shift), {}
    for lang, rows in held.dropna(subset=["lang"]).groupby("lang"):
        if rows["count"][rows["label"] == 1].sum() >= LEAST_TOXIC:
            thresholds[lang] = float(np.clip(best_threshold(*columns(rows), usual, rows["count"].to_numpy()), 0.3, 0.9))
    return model, thresholds


def toxicity_score(model: ConvolutionalScorer, text: str, spark) -> Column:
    """The score of a text column; every text is read whole."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [shared.value.score(list(texts[s : s + 1024])) for s in range(0, len(texts), 1024)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return score(F.col(text))


def is_toxic(score: Column, lang: Column, thresholds: dict[str, float], usual: float = 0.7) -> Column:
    """Whether a score reaches its language's threshold; unknown languages take the usual one."""
    limit = F.lit(usual)
    for name, threshold in thresholds.items():
        limit = F.when(lang == name, threshold).otherwise(limit)
    return score >= limit


def score_documents(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.7) -> DataFrame:
    """Score every document, learning from labelled documents that are not held out.

    Takes documents (``doc_id``, ``text``, ``lang``) and labels (``doc_id``, ``toxic``).
    Returns doc_id, held_out, score (0 to 1), predicted (1 from ``threshold`` on) and toxic
    (by the threshold of the language).  Texts without words get the score of no evidence.
    Repeated rows come back repeated; other columns are ignored.
    """
    model, thresholds = fit(docs, labels, ~held_out)
    scored = docs.select("doc_id", "lang", held_out.alias("held_out"), toxicity_score(model, "text", docs.sparkSession).alias("score"))
    return scored.select(
        "doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"),
        is_toxic(F.col("score"), F.col("lang"), thresholds).alias("toxic"),
    )

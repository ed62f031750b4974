"""A quality classifier from trusted positives and unlabelled text.

Poor text is too varied to label, so the classifier sees only good documents and a mix of
everything.  It minimises the non-negative unbiased risk: the risk on unlabelled text, less
the part that its good documents explain by the class prior, never below zero.

The inputs describe the form of a text, not its words: how often each kind of character
follows each other kind, and how much of the text repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.llm.common import labelled
from viewtide.llm.training import batches, deal, rounds, summed, summed_in_place

#: Characters with a kind of their own; all others are upper case, lower case, digits, spaces or rest.
MARKS = ".,;:!?\"-|#*$%&<>@/\n"
KINDS = len(MARKS) + 5
INPUTS = KINDS * KINDS + 4
#: Characters of a text that are counted at a time.
BLOCK = 1 << 20
#: Texts that are scored at a time; their scaled inputs take several times the memory of the inputs.
ROWS = 512
#: Bytes of text that one task learns from, and the documents of each kind without which nothing is learnt.
SHARE, LEAST = 64 << 20, 20


@lru_cache(1)
def _kinds() -> np.ndarray:
    """The kind of each character below U+0600; those above count as lower case letters."""
    chars = [chr(c) for c in range(0x600)]
    order = (str.isupper, str.isalpha, str.isdigit, str.isspace)
    rest = [next((k for k, test in enumerate(order) if test(c)), 4) for c in chars]
    return np.array([5 + MARKS.index(c) if c in MARKS else kind for c, kind in zip(chars, rest, strict=True)], np.int64)


def describe(text: str | None) -> np.ndarray:
    """The inputs for one text; all zero if it is null or empty."""
    found = np.zeros(INPUTS, np.float32)
    if not text:
        return found
    codes, pairs, table = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), np.zeros(KINDS * KINDS), _kinds()
    for start in range(0, len(codes), BLOCK):
        part = codes[start : start + BLOCK + 1]
        kinds = np.where(part < len(table), table[np.minimum(part, len(table) - 1)], 1)
        pairs += np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
    found[: KINDS * KINDS] = np.sqrt(pairs / max(1, pairs.sum()))
    words, lines = text.split(), text.split("\n")
    count = max(1, len(words))
    repeats = sum(map(str.__eq__, words, words[1:])) / count
    found[-4:] = repeats, 1 - len(set(lines)) / len(lines), np.log1p(count) / 10, len(set(words)) / count
    return found


@dataclass
class QualityScorer:
    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    def _layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = np.column_stack([((inputs - self.centre) / self.spread).clip(-5, 5), np.ones(len(inputs), np.float32)])
        inner = np.tanh(scaled @ self.hidden)
        return scaled, inner, np.column_stack([inner, np.ones(len(inner), np.float32)]) @ self.output

    def score(self, inputs: np.ndarray) -> np.ndarray:
        margins = [self._layers(inputs[s : s + ROWS])[2] for s in range(0, max(1, len(inputs)), ROWS)]
        return 1 / (1 + np.exp(-np.concatenate(margins).clip(-30, 30)))


def fresh(centre: np.ndarray, spread: np.ndarray) -> QualityScorer:
    """A network that has learnt nothing yet and calls every document good."""
    draw = np.random.default_rng(11)
    hidden = draw.normal(0, 0.03, (INPUTS + 1, 16)).astype(np.float32)
    return QualityScorer(centre, spread + 0.01, hidden, np.append(draw.normal(0, 0.1, 16), 1.0))


def train(model: QualityScorer, good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000, rate: float = 0.002) -> QualityScorer:
    """Minimise ``prior * R(good, 1) + max(0, R(unlabelled, 0) - prior * R(good, 0))`` with Adam.

    Every row is used, for which it takes more than ``steps`` if need be.
    """
    draw, model = np.random.default_rng(13), replace(model)
    if min(len(good), len(unlabelled)) < LEAST:
        return model
    steps = max(steps, -(-len(good) // 128), -(-len(unlabelled) // 256))
    chosen = [batches(draw, np.arange(len(part)), size, steps) for part, size in ((good, 128), (unlabelled, 256))]
    moments = [[np.zeros_like(p, float), np.zeros_like(p, float)] for p in (model.hidden, model.output)]
    for step, (p, u) in enumerate(zip(*chosen, strict=True), 1):
        scaled, inner, margin = model._layers(np.concatenate([good[p], unlabelled[u]]))
        score = 1 / (1 + np.exp(-margin.clip(-30, 30)))
        loss = np.logaddexp(0, margin)  # of calling a document good that is not
        negative = loss[128:].mean() - prior * loss[:128].mean()
        back = np.concatenate([-prior * score[:128] / 128, score[128:] / 256])
        if negative < 0:  # fitted beyond what is possible: step back on this part alone
            back = -back
        else:
            back[:128] += prior * (score[:128] - 1) / 128
        slopes = [None, np.column_stack([inner, np.ones(len(inner))]).T @ back]
        slopes[0] = scaled.T @ (back[:, None] * model.output[:-1] * (1 - inner**2)) + 1e-4 * model.hidden
        for name, slope, (first, second) in zip(("hidden", "output"), slopes, moments, strict=True):
            first += 0.1 * (slope - first)
            second += 0.001 * (slope**2 - second)
            move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            setattr(model, name, (getattr(model, name) - move).astype(np.float32))
    return model


def estimated_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good documents among unlabelled ones, without any label of a poor one.

    A classifier learns from every other document and scores the rest.  Above a high enough
    score everything is good, so unlabelled documents are found there as much more rarely than
    good ones as good ones are rare among them.  Of all scores, the one with the lowest upper
    bound on that ratio is taken.  The result is two standard errors below the ratio, as a prior
    above the truth lets poor text pass.  One half if there are too few documents to tell.
    """
    if min(len(good), len(unlabelled)) < 2 * LEAST:
        return 0.5
    every = np.concatenate([good[::2], unlabelled[::2]])
    model = train(fresh(every.mean(axis=0), every.std(axis=0)), good[::2], unlabelled[::2], 0.5, steps=300)
    known, mixed = (np.sort(model.score(part[1::2])) for part in (good, unlabelled))
    above = np.arange(len(known), 0, -1) / len(known)
    share = 1 - np.searchsorted(mixed, known) / len(mixed)
    ratio = share / above
    doubt = (np.sqrt(np.log(40) / 2 / len(known)) + np.sqrt(np.log(40) / 2 / len(mixed))) / above
    best = np.argmin(ratio + doubt)
    error = np.sqrt(share[best] * (1 - share[best]) / len(mixed) + ratio[best] ** 2 * above[best] * (1 - above[best]) / len(known))
    return float(np.clip(ratio[best] - 2 * error / above[best], 0.01, 1))


def _inputs(text: str) -> Column:
    """The inputs for a text column, as bytes."""

    @F.pandas_udf("binary")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([describe(text).tobytes() for text in texts], dtype=object)

    return described(F.col(text))


def fit(docs: DataFrame, labels: DataFrame, in_fold: Column) -> QualityScorer:
    """Train on all documents, of which those labelled as good are known to be so.

    Labels of poor documents are not read.  Each task estimates the class prior from its own
    documents, of which it gets the inputs and not the texts.
    """
    marked = labelled(docs.select("doc_id", "text"), labels.where("quality = 1"), "quality", in_fold, "left")
    dealt, count = deal(marked, SHARE)

    def survey(rows: pd.DataFrame) -> np.ndarray:
        every = np.array([describe(text) for text in rows["text"]])
        sums = every.sum(axis=0, dtype=float), np.square(every, dtype=float).sum(axis=0)
        return np.concatenate([*sums, [len(every)]])

    total = summed_in_place(marked.select("text"), survey)
    if total is None or not total[-1]:
        return fresh(np.zeros(INPUTS), np.zeros(INPUTS))
    centre, squares, _ = np.split(total / total[-1], [INPUTS, 2 * INPUTS])
    spread = np.sqrt(np.maximum(squares - centre**2, 0))
    model = fresh(centre.astype(np.float32), spread.astype(np.float32))
    for first, last in rounds(count):

        def learnt(rows: pd.DataFrame, start=model, steps=300 if first else 3000) -> np.ndarray:
            every = np.frombuffer(b"".join(rows["inputs"]), np.float32).reshape(-1, INPUTS)
            good = every[rows["label"].notna().to_numpy()]
            found = train(start, good, every, estimated_prior(good, every), steps)
            return np.concatenate([found.hidden.ravel(), found.output, [1]])

        chosen = dealt.where(F.col("learner").between(first, last))
        described = chosen.select("learner", "doc_id", "label", _inputs("text").alias("inputs"))
        total = summed(described, learnt, last - first + 1, ("doc_id", "inputs"))
        if total is not None:
            hidden, output = np.split((total[:-1] / total[-1]).astype(np.float32), [model.hidden.size])
            model = replace(model, hidden=hidden.reshape(model.hidden.shape), output=output)
    return model


def quality_score(model: QualityScorer, text: str, spark) -> Column:
    """The score of a text column; every text is read whole."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [shared.value.score(np.array([describe(t) for t in texts[s : s + 512]])) for s in range(0, len(texts), 512)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return score(F.col(text))


def score_documents(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3) -> DataFrame:
    """Score every document, learning from labelled documents that are not held out.

    Takes documents (``doc_id``, ``text``) and labels (``doc_id``, ``quality``).  Returns
    doc_id, held_out, score (0 to 1, higher is better) and predicted (1 from ``threshold``
    on).  Null and empty texts get the score of an empty description.  Repeated rows come
    back repeated; other columns are ignored.
    """
    model = fit(docs, labels, ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model, "text", docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

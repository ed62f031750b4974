"""Both classifiers on held-out rows, and odd texts."""

import os
import tracemalloc

import numpy as np
import pytest

from viewtide.llm import quality, toxicity, training
from viewtide.llm.common import fold, labelled, read


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return read(spark, folder, "documents"), read(spark, folder, "labels")


def wrong_share(found, labels, label, truth):
    held = found.where("held_out").select("doc_id", "predicted").join(labels, "doc_id").where(f"{label} = {truth}")
    return held.where(f"predicted <> {truth}").count() / held.count()


def test_toxic_documents_are_found(tables):
    docs, labels = tables
    found = toxicity.score_documents(docs, labels, fold("doc_id", 3) == 1)
    assert found.count() == docs.count()
    assert wrong_share(found, labels, "toxic", 0) <= 0.02
    assert wrong_share(found, labels, "toxic", 1) <= 0.5


def test_poor_documents_are_found(tables):
    docs, labels = tables
    found = quality.score_documents(docs, labels, fold("doc_id", 5) == 0)
    assert wrong_share(found, labels, "quality", 1) <= 0.05
    assert wrong_share(found, labels, "quality", 0) <= 0.4


def test_labels_of_poor_documents_are_not_read(tables):
    docs, labels = tables
    models = [quality.fit(docs, rows, fold("doc_id", 5) != 0) for rows in (labels, labels.where("quality = 1"))]
    assert np.array_equal(models[0].hidden, models[1].hidden)


@pytest.mark.parametrize("share", [0.3, 0.6, 0.9])
def test_the_share_of_good_documents_is_estimated_from_below(share):
    draw = np.random.default_rng(4)
    good = lambda count: draw.normal(0.3, 1, (count, quality.INPUTS)).astype(np.float32)
    many = round(2000 * share)
    mixed = draw.permutation(np.concatenate([good(many), good(2000 - many) - 0.6]))
    assert share - 0.1 <= quality.estimated_prior(good(2000), mixed) <= share + 0.02


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "en"), (3, "!", "en"), (3, "word " * 30_000, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for module in (quality, toxicity):
        scores = [r["score"] for r in module.score_documents(docs, labels, fold("doc_id", 3) == 1).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)


def test_training_finds_toxic_documents_and_the_start_does_not(tables):
    docs, labels = tables
    rows = docs.join(labels.where("toxic IS NOT NULL"), "doc_id").orderBy("doc_id").collect()
    texts, truth = [r["text"] for r in rows], np.array([r["toxic"] for r in rows])
    known = np.arange(len(rows)) % 3 > 0

    def outranked(steps):
        """How often a toxic document outranks a clean one, among those that were not learnt."""
        model = toxicity.train([t for t, k in zip(texts, known, strict=True) if k], truth[known], steps=steps)
        scores = model.score([t for t, k in zip(texts, known, strict=True) if not k])
        toxic, clean = scores[truth[~known] == 1], scores[truth[~known] == 0]
        return (toxic[:, None] > clean).mean()

    assert outranked(0) < 0.7 and outranked(800) > 0.8


def test_slopes_of_the_convolutional_network():
    draw, model = np.random.default_rng(1), toxicity.ConvolutionalScorer.fresh()
    buckets = draw.integers(0, toxicity.BUCKETS, (40, 3))
    words, labels = draw.integers(0, 40, (6, 12)), np.array([0, 1, 0, 1, 1, 0.0])
    words[0, 9:] = -1
    model.embeddings, model.filters = model.embeddings.astype(float), [part.astype(float) for part in model.filters]
    parts = [*model.filters, model.bias, model.weights, model.intercept]

    def loss():
        found = 0.0
        for row, label in zip(words, labels, strict=True):
            vectors = np.where(row[:, None] >= 0, model.embeddings[buckets[row]].sum(axis=1), 0)
            peaks, first = [], 0
            for width in toxicity.WIDTHS:
                answers = [sum(vectors[i + k] @ model.filters[first + k] for k in range(width)) for i in range(len(row) - width + 1)]
                peaks.append(np.max(answers, axis=0))
                first += width
            margin = np.maximum(np.concatenate(peaks) + model.bias, 0) @ model.weights + model.intercept[0]
            found += np.logaddexp(0, -margin if label else margin) / len(words)
        return found

    slopes, known, pulls = model.slopes(words, buckets, labels)
    busiest = int(np.abs(pulls[:, 2]).argmax())
    checks = [(part, slope) for part, slope in zip(parts[:-3], slopes, strict=False)]
    for values, place, slope in [*[(p, (1, 2), s[1, 2]) for p, s in checks], (model.embeddings, (known[busiest], 2), pulls[busiest, 2])]:
        before = loss()
        values[place] += 1e-6
        assert (loss() - before) / 1e-6 == pytest.approx(slope, abs=1e-5, rel=1e-3)
        values[place] -= 1e-6


def test_thresholds_make_the_fewest_mistakes():
    scores, labels = np.array([0.1, 0.2, 0.4, 0.8, 0.9]), np.array([0, 0, 1, 1, 1])
    assert 0.2 < toxicity.best_threshold(scores, labels, 0.7) < 0.4
    assert toxicity.best_threshold(scores, np.zeros(5), 0.7) == 0.7


def test_every_document_is_learnt_once_and_by_one_learner(spark):
    docs = spark.range(12_000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS toxic")
    dealt, count = training.deal(labelled(docs, labels, "toxic", fold("doc_id", 3) != 1), 10_000)
    kept = sorted(r["doc_id"] for r in docs.where(fold("doc_id", 3) != 1).collect())
    found = np.zeros(12_000)
    for first, last in training.rounds(count):
        found += training.summed(dealt.where(dealt.learner.between(first, last)), lambda rows: np.bincount(rows["doc_id"], minlength=12_000))
    assert count > 5 and list(np.flatnonzero(found)) == kept and found.max() == 1


def test_quality_learners_get_inputs_and_no_texts(tables, monkeypatch):
    docs, labels = tables
    moved, whole = [], training.summed
    monkeypatch.setattr(quality, "summed", lambda rows, *rest: moved.append(rows.columns) or whole(rows, *rest))
    quality.fit(docs.limit(200), labels, fold("doc_id", 5) != 0)
    assert moved == [["learner", "doc_id", "label", "inputs"]]


def test_arrays_of_many_learners_are_added_without_an_rdd(spark, monkeypatch):
    monkeypatch.setattr(type(spark.range(1)), "rdd", property(lambda rows: pytest.fail("a second Python process for each task")))
    rows = spark.range(300).selectExpr("id AS doc_id", "'' AS text", "id % 100 AS learner")
    count = lambda rows: np.bincount(rows["doc_id"], minlength=300)
    assert (training.summed(rows, count, 100) == 1).all() and (training.summed_in_place(rows, count) == 1).all()
    assert training.summed(rows.limit(0), count) is None and training.summed_in_place(rows.limit(0), count) is None


def peak(work):
    """The most memory that ``work`` takes at once, in bytes."""
    tracemalloc.start()
    work()
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return most


def test_learning_and_scoring_take_little_memory_beside_their_input():
    words = " ".join(f"word{i}" for i in range(50_000))
    assert peak(lambda: toxicity._read([words])) < 250 * 50_000
    inputs = np.zeros((20_000, quality.INPUTS), np.float32)
    model = quality.fresh(inputs[0], inputs[0])
    assert peak(lambda: model.score(inputs)) < inputs.nbytes / 2

"""The network's probabilities and its learning against plain versions, and on real text."""

import os

import numpy as np
import pytest

from viewtide.llm import language_model as lm
from viewtide.llm.common import read


@pytest.fixture
def network():
    draw = np.random.default_rng(1)
    parts = lm.fresh_network(draw.integers(0, 50, lm.CLASSES * lm.MEMBERS).astype(float))
    return [(part + draw.normal(0, 0.3, part.shape)).astype(np.float64) for part in parts]


def plain(network, around, number):
    """The log-probability of one word by the definition."""
    tables, to_class, to_member, class_bias, member_bias = network
    hidden = np.tanh(sum(tables[i][word] for i, word in enumerate(around)))
    log_softmax = lambda x: x - np.log(np.exp(x).sum())
    c, m = divmod(number, lm.MEMBERS)
    return log_softmax(hidden @ to_class + class_bias)[c] + log_softmax(hidden @ to_member[c] + member_bias[c])[m]


def examples(count):
    draw = np.random.default_rng(2)
    return draw.integers(0, lm.EDGE + 1, (len(lm.OFFSETS), count)), draw.integers(0, 200, count)


def test_log_probabilities(network):
    around, numbers = examples(60)
    found = lm.log_probabilities([part.astype(np.float32) for part in network], around, numbers)
    assert found == pytest.approx([plain(network, a, n) for a, n in zip(around.T, numbers, strict=True)], abs=1e-3)


def test_learning_follows_the_slope(network):
    around, numbers = examples(20)
    total = lambda parts: sum(plain(parts, a, n) for a, n in zip(around.T, numbers, strict=True))
    moved, rate = [part.astype(np.float32) for part in network], 1e-3
    before = [part.copy() for part in moved]
    lm.learn(moved, around, numbers, rate)
    places = [(0, (1, around[1, 3], 2)), (1, (3, int(numbers[0]) // lm.MEMBERS)), (2, (int(numbers[1]) // lm.MEMBERS, 4, 5)), (3, (1,)), (4, (int(numbers[2]) // lm.MEMBERS, 7))]
    for part, place in places:
        shifted = [p.copy() for p in network]
        shifted[part][place] += 1e-5
        slope = (total(shifted) - total(network)) / 1e-5
        assert (moved[part][place] - before[part][place]) / rate == pytest.approx(slope, abs=0.02 + 0.02 * abs(slope))


def test_a_word_beside_several_others_is_moved_by_each(network):
    around, numbers = examples(20)
    around[1] = 7
    moved = [[part.astype(np.float32) for part in network] for _ in range(len(numbers) + 1)]
    for i, parts in enumerate(moved[1:]):
        lm.learn(parts, around[:, i : i + 1], numbers[i : i + 1], 1e-3)
    lm.learn(moved[0], around, numbers, 1e-3)
    steps = [parts[0][1, 7] - network[0][1, 7] for parts in moved]
    assert steps[0] == pytest.approx(sum(steps[1:]), abs=1e-5)


def test_the_averaged_network_beats_word_frequency_on_unseen_documents(spark):
    docs = read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents").selectExpr("doc_id", "lower(text) AS text")
    seen, unseen = docs.where("doc_id % 5 <> 0").repartition(4, "doc_id"), docs.where("doc_id % 5 = 0")
    frequent, counts, _, _ = lm.vocabulary(seen)
    start = lm.fresh_network(counts)
    trained = lm._averaged(seen.select("text"), frequent, start, every=1, rate=0.005)
    scores = np.zeros(2)
    for row in unseen.collect():
        doc = lm.numbered(lm._words(row["text"]), frequent)
        if len(doc):
            around = lm._around(lm._padded(doc), np.arange(len(doc)))
            scores += [lm.log_probabilities(parts, around, doc).sum() for parts in (trained, start)]
    assert scores[0] > scores[1]

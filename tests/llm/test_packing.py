"""Token ids, sequence packing and its bound against plain versions."""

import os
import random
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from viewtide.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Made up, to hold whatever a tokenizer treats in its own way.
TEXTS = [
    None, "", " \n\t", "It's DONE, isn't it?!'s 3.14", "Ça coûte 20€, naïve façade; ÀÉÎ ß µ ²", "café İstanbul ΣΑΣ 漢字かな 🙂🙂",
    "a\x1cb \x1f c\x85d\xa0e f", "x<|endoftext|>y <|startoftext|>", "e ́ f", "word " * 9000, "Supercalifragilistic###$$$ --- '''s",
]


def sizes(seed, count, most):
    return np.array([random.Random(seed * 10_000 + i).randint(1, most) for i in range(count)])


def test_word_ids_are_the_tokenizer_s():
    tokenizer = Tokenizer.from_file(PATH)
    with open(PATH, encoding="utf-8") as file:
        known = packing.WordIds(file.read())
    for text in TEXTS * 2:
        assert known.of(text) == array("I", tokenizer.encode(text or "", add_special_tokens=False).ids).tobytes(), text


def test_documents_come_back_from_the_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHELF", 20)
    big = 2**53
    rows = [(big + i if i else None, t, 1) for i, t in enumerate(TEXTS)] + [(i, "some words " * (i % 40), 2) for i in range(150)] + [(5, "some words " * 5, 2)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, number int"), size=64).cache()
    tokenizer = Tokenizer.from_file(PATH)
    whole = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in packing.sequences(packed).collect()}
    assert all(len(ids) <= 64 for ids in whole.values())
    assert 64 * len(whole) <= 1.05 * sum(map(len, whole.values()))
    found = {}
    for r in sorted(packed.collect(), key=lambda r: (r["doc_id"] or 0, r["start"])):
        part = whole[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]]
        assert part.tobytes() == bytes(r["ids"]) and r["start"] == 64 * r["piece"]
        found.setdefault(r["doc_id"], []).extend(part.tolist())
    for doc_id, text, _ in rows:
        own = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert found[doc_id] == (own + own if doc_id == 5 else own)


def test_best_fit_leaves_no_overlap_and_respects_the_bound():
    for seed, most in enumerate((10, 40, 64, 100)):
        lengths = sizes(seed, 300, most)
        sequence, offset = packing.best_fit(lengths, 100)
        for s in range(sequence.max() + 1):
            own = sorted(zip(offset[sequence == s], lengths[sequence == s], strict=True))
            assert [o for o, _ in own] == np.cumsum([0, *[n for _, n in own]])[:-1].tolist() and sum(n for _, n in own) <= 100
        assert -(-lengths.sum() // 100) <= packing.fewest_sequences(lengths, 100) <= sequence.max() + 1


def fewest(lengths, rooms=()):
    """The true minimum, by trying every place for every piece."""
    if not lengths:
        return len(rooms)
    first, *rest = lengths
    tried = {r for r in rooms if r >= first}
    options = [fewest(rest, tuple(sorted([*rooms[: rooms.index(r)], r - first, *rooms[rooms.index(r) + 1 :]]))) for r in tried]
    return min([*options, fewest(rest, tuple(sorted([*rooms, 12 - first])))])


def test_no_packing_undercuts_the_bound():
    for seed in range(40):
        lengths = sizes(seed, 7, 12)
        assert packing.fewest_sequences(lengths, 12) <= fewest(sorted(lengths.tolist(), reverse=True))
    assert packing.fewest_sequences(np.array([51] * 10), 100) == 10
    assert packing.fewest_sequences(np.array([34] * 10), 100) == 5


@pytest.mark.parametrize("length", [1, 30, 35, 64])
def test_equal_pieces_take_the_fewest_sequences(spark, monkeypatch, length):
    monkeypatch.setattr(packing, "SHELF", 50)
    placed = packing.place(spark.range(400).selectExpr("id AS number", f"{length}L AS length"), size=64)
    assert placed.count() == 400
    assert placed.select("sequence_id").distinct().count() <= -(-400 // (64 // length))


def test_an_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0

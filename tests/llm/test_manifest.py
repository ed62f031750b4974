"""Manifests, roots and proofs against plain Python, on small made-up rows with odd ones among them."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from viewtide.llm import manifest

KIND = "doc_id long, source string, lang string, n_chars int, text string, leaf string, partition int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def encoded(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        levels.append(nodes)
    return levels


def siblings(levels, place):
    for level in levels[:-1]:
        first = place - place % 3
        yield from (node for i, node in enumerate(level[first : first + 3], first) if i != place)
        place //= 3


def expected(rows):
    leaf = lambda r: digest(*map(encoded, r[:5]))
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources}
    trees = {s: tree([leaf(r) for r in own[s]]) for s in sources}
    top = tree([trees[s][-1][0] for s in sources])
    return [
        (r[0], leaf(r), trees[s][-1][0], top[-1][0], digest(*siblings(trees[s], i), *siblings(top, k)))
        for k, s in enumerate(sources) for i, r in enumerate(own[s])
    ]


@pytest.fixture
def rows():
    big = 2**53
    odd = [(big, "a", None, None, None), (big + 1, "a", "en", 0, ""), (None, "a", "en", 1, "x"), (None, "é", "en", 1, "y"), (7, None, "de", 2, "ü\n"), (7, None, "de", 2, "ü\n")]
    many = [(i, f"s{i % 5}" if i % 3 else "hot", "en", i, f"line {i}\nend") for i in range(400)]
    return [(*r, "clash", 1) for r in [*odd, *many, (9999, "long", "en", 1, "word " * 100_000)]]


@pytest.mark.parametrize("partition", [7, manifest.PARTITION])
def test_proofs_equal_plain_trees(spark, rows, monkeypatch, partition):
    monkeypatch.setattr(manifest, "PARTITION", partition)
    docs = spark.createDataFrame(rows, KIND).repartition(5)
    found = manifest.audit(docs.withColumn("received", F.col("text"))).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted([tuple(r)[:5] for r in found], key=key) == sorted(expected(rows), key=key)
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in found)


def test_a_changed_text_is_noticed(spark, rows):
    docs = spark.createDataFrame(rows, KIND).withColumn("received", F.replace("text", F.lit("\n"), F.lit("")))
    found = manifest.audit(docs.where("doc_id < 400")).collect()
    assert found and not any(r["verified"] for r in found)


def test_partitions_fetch_only_what_they_cannot_derive():
    assert list(manifest.missing(range(9), 9)) == []
    assert list(manifest.missing([4], 9)) == [(0, 3), (0, 5), (1, 0), (1, 2)]
    assert list(manifest.missing([3, 4, 5, 6], 10)) == [(0, 7), (0, 8), (1, 0), (2, 1)]


def test_empty_and_single_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x", "", 0)], KIND).withColumn("received", F.col("text"))
    only = manifest.audit(docs).first()
    assert only["leaf"] == only["subroot"] == only["root"] and only["proof_sha256"] == digest() and only["verified"]
    assert manifest.audit(docs.limit(0)).count() == 0

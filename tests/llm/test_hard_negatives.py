"""Hard negatives against plain inner products."""

import math

import numpy as np
from pyspark.sql import functions as F

from viewtide.llm import hard_negatives as hn

KIND = "vec_id long, embedding array<float>, label int, part int"


def rows(count=300, size=8):
    draw = np.random.default_rng(4)
    centres = draw.normal(0, 0.3, (4, size))
    found = [(i, (centres[i % 4] + draw.normal(0, 0.2, size)).astype(np.float32).tolist(), i % 4, 0) for i in range(count)]
    found[50] = (50, found[60][1], 2, 0)  # a tie
    return found


def expected(rows, every=10):
    usable = [r for r in rows if r[0] is not None and r[1] and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    usable = sorted({r[0]: (r[0], [math.floor(256 * x) for x in r[1]], r[2]) for r in usable}.values())
    found = []
    for a in (r for r in usable if r[0] % every == 0):
        scored = sorted((-sum(x * y for x, y in zip(a[1], r[1], strict=True)), r[0], r[2]) for r in usable if r[0] != a[0] and len(r[1]) == len(a[1]))
        for p, positive, _ in [s for s in scored if s[2] == a[2]][:5]:
            fits = [s for s in scored if s[2] != a[2] and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            found += [(a[0], positive, k, s[1], -p, -s[0]) for k, s in enumerate(fits, 1)]
    return sorted(found)


def test_negatives_equal_a_scan(spark, monkeypatch):
    monkeypatch.setattr(hn, "ANCHORS", 10)
    monkeypatch.setattr(hn, "PACKED", 7)
    odd = [(None, [0.1] * 8, 1, 0), (1000, None, 1, 0), (1010, [0.1] * 7 + [None], 1, 0), (1020, [math.nan] * 8, 1, 0), (1030, [math.inf] * 8, 1, 0)]
    odd += [(1040, [0.5] * 8, None, 0), (1050, [], 1, 0), (1060, [0.5] * 3, 1, 0), (1061, [0.5] * 3, 1, 0), (1062, [0.4] * 3, 2, 0), (2**53 + 1, [0.2] * 8, 1, 0)]
    every = rows() + odd
    table = spark.createDataFrame(every + every[:20], KIND)
    found = hn.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert found and sorted(map(tuple, found)) == expected(every)


def test_wide_integers_hold_exact_scores():
    draw = np.random.default_rng(1)
    for largest in (3, 160, 30_000, hn.LARGEST - 1):
        vectors = draw.integers(-largest, largest + 1, (50, 16))
        vectors[0], vectors[1] = largest, -largest
        packed = hn.PackedRows(vectors, largest + 1)
        for anchor in vectors[:5]:
            assert packed.scores(anchor).tolist() == (vectors @ anchor).tolist()


def test_an_empty_table(spark):
    assert hn.hard_negatives(spark.createDataFrame([], KIND), F.lit(True)).count() == 0

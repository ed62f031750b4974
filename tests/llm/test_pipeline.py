"""The stages of the corpus pipeline on small made-up tables with odd rows among them."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

#: The columns of documents, and extra ones that share names with columns inside the stages.
KIND = "doc_id long, text string, lang string, source string, n_chars long, copies string, copy int, kept int, n_words int, label int, score int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("n", "ra", "st", "vel", "", "dim")]


def prose(seed, count=60):
    return " ".join(random.Random(seed).choices(WORDS, k=count)).capitalize() + "."


PASSAGE = prose(900, 20)
NEAR = " ".join([*prose(1, 100).split()[:99], "changed"])
ODD = [None, "", " \n\t", "one", "word " * 60_000]
TEXTS = [prose(1, 100), prose(1, 100), NEAR, f"{prose(2)} {PASSAGE} {prose(3)}", *ODD, *[prose(s) for s in range(10, 40)]]


@pytest.fixture
def tables(spark, tmp_path):
    def write(docs, labels, benchmark):
        spark.createDataFrame(docs, KIND).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write


def rows():
    extra = ("x", 7, 0, 1, 1, 1)
    docs = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 3 else f"s{i % 2}", None if t is None else len(t), *extra) for i, t in enumerate(TEXTS)]
    return [*docs, docs[-1]]


def test_every_stage_takes_odd_rows(spark, tables):
    folder = tables(rows(), [(10, 1, 0), (11, 1, 0), (12, None, None), (12, 1, 0)], [(1, PASSAGE), (2, None), (None, "...")])
    docs = pipeline.read(spark, folder, "documents")
    stages = dict(pipeline.STAGES)
    ids = lambda df: sorted(r["doc_id"] for r in df.select("doc_id").collect())
    every = list(range(len(TEXTS)))

    for name in ("toxicity", "quality"):
        found = stages[name](spark, docs, folder)
        assert found.columns == docs.columns and set(range(9, len(TEXTS))) <= set(ids(found))
    found = stages["near_duplicates"](spark, docs, folder)
    assert found.columns == docs.columns and ids(found) == [i for i in every if i not in (1, 2)]
    found = stages["benchmark_passages"](spark, docs, folder)
    assert found.columns == docs.columns and ids(found) == sorted([*[i for i in every if i != 3], every[-1]])

    mixed = stages["source_mix"](spark, docs.distinct(), folder)
    assert mixed.columns == [c for c in docs.columns if c != "copy"] + ["copy"]
    times = Counter(ids(mixed))
    assert not times.keys() & {4, 5, 6} and max(times.values()) == 2
    assert {r["copy"] for r in mixed.select("copy").collect()} == {1, 2}


def test_the_pipeline_takes_empty_tables(spark, tables):
    assert pipeline.run(spark, tables([], [], [])).count() == 0

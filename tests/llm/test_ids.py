"""Ids that are null, repeated, or too large for a floating-point number: no row and no match is lost."""

import corpus_pipeline
from viewtide.llm import chat_format, decontamination, language_model, near_duplicates, token_counts

BIG = 2**53
PASSAGE = "one two three four five six seven eight nine ten eleven"
KIND = "doc_id long, text string"


def ids(found):
    return sorted((r["doc_id"] for r in found.collect()), key=str)


def test_ids_stay_as_they_are(spark):
    docs = spark.createDataFrame([(BIG, "a b c"), (BIG + 1, "d e f"), (None, "g h i"), (None, "a b c"), (7, "j k"), (7, "l m n")], KIND)
    expected = sorted([BIG, BIG + 1, None, None, 7, 7], key=str)
    assert ids(token_counts.count_tokens(docs)) == ids(language_model.pseudo_likelihood(docs)) == expected
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted((str(r["doc_id"]), r["kept"]) for r in found if r["doc_id"] != 7) == [
        (str(BIG), True), (str(BIG + 1), True), ("None", False), ("None", True),
    ]


def test_conversations_without_an_id_are_one(spark):
    turns = [(BIG, 0, "user", "a"), (BIG + 1, 0, "user", "b"), (None, 0, "user", "c"), (None, 1, "assistant", "d")]
    chats = chat_format.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {r["conv_id"]: r["n_turns"] for r in chat_format.read_back(chats).collect()}
    assert found == {BIG: 1, BIG + 1: 1, None: 2}
    assert chat_format.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_every_text_and_every_passage_is_looked_for(spark):
    other = "red orange yellow green blue indigo violet black white grey"
    docs = spark.createDataFrame([(1, f"x {PASSAGE}"), (None, f"y {PASSAGE}"), (2, "clean"), (2, f"z {other}"), (None, "clean too"), (BIG + 1, other)], KIND)
    items = spark.createDataFrame([(5, PASSAGE), (5, other), (6, other), (None, PASSAGE)], "item_id long, text string")
    found = sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["n_items"]) for r in decontamination.contamination(docs, items).collect())
    assert found == [("1", 12, 11, 1), ("2", 1, 0, 0), ("2", 11, 10, 2), (str(BIG + 1), 10, 10, 2), ("None", 2, 0, 0), ("None", 12, 11, 1)]


def test_the_pipeline_keeps_clean_documents_whatever_their_ids(spark, tmp_path):
    texts = [" ".join(f"w{(i * 7 + k * k) % 997}" for k in range(40)) for i in range(6)]
    docs = spark.createDataFrame([(1, texts[0], "a"), (1, texts[1], "a"), (None, texts[2], "a"), (None, texts[3], "b"), (2, texts[0], "b"), (3, texts[4] + " " + PASSAGE, "b"), (3, texts[5], "b")], KIND + ", source string")
    spark.createDataFrame([(5, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_copies(spark, docs, str(tmp_path))
    assert kept.count() == 6 and {r["text"] for r in kept.collect()} >= set(texts[:4])
    clean = corpus_pipeline.drop_benchmark_passages(spark, kept, str(tmp_path))
    assert sorted(r["text"] for r in clean.collect()) == sorted(texts[:4] + texts[5:])
    mixed = corpus_pipeline.mix_sources(spark, clean, str(tmp_path))
    assert None in {r["doc_id"] for r in mixed.collect()}

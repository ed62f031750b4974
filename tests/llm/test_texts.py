"""Operations on documents, on small made-up rows with odd ones among them, against plain Python."""

import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from viewtide.llm import chat_format, decontamination, host_rules, language_model, mixing, near_duplicates, token_counts, url_filter

KIND = "doc_id long, text string, source string, n_words string, band int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("n", "ra", "st", "vel", "", "dim")]


def text(seed, count):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def documents(spark, texts):
    """Documents with a null source here and there, and columns whose names clash with results."""
    rows = [(i, t, None if i % 7 == 3 else f"s{i % 3}", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, KIND)


@pytest.fixture(scope="module")
def texts():
    base, long = text(1, 80), text(2, 6000)
    near = [" ".join(base.split()[:k] + ["changed"] + base.split()[k + 1 :]) for k in (5, 40, 70)]
    odd = [None, "", " \t\n", "one", "One", "two words", "a a a a a a a a a a a a", "###|||###"]
    return [base, base.upper(), *near, long, long + " tail", *odd, *[text(s, 60) for s in range(10, 25)]]


def brute_components(texts, size, percent):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        n = min(size, len(w))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_near_duplicates_equal_all_pairs(spark, texts):
    found = near_duplicates.near_duplicates(documents(spark, texts), shingle_words=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_components(texts, 2, 80)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_a_large_group_of_near_copies_loses_no_link(spark):
    base, draw = text(5, 120).split(), random.Random(6)
    copies = []
    for i in range(150):
        words = list(base)
        for _ in range(draw.randint(0, 14)):
            words[draw.randrange(len(words))] = draw.choice(WORDS)
        copies.append(" ".join(words))
    found = near_duplicates.near_duplicates(documents(spark, copies), shingle_words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: c for i, (_, c) in brute_components(copies, 2, 80).items()}


def test_blocks_find_every_link_across_sizes(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "COMPARED_TOGETHER", 4)
    base = text(7, 120).split()
    texts = [" ".join(base[:n]) for n in range(20, 121, 4)]
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    step = math.log(1.0001 * 1.25)
    rows = [(5, i, i, i % 2 == 1, math.floor(math.log(len(s)) / step)) for i, s in enumerate(sets)]
    members = spark.createDataFrame(rows, "main long, doc_id long, own long, apart boolean, size_step long")
    found = near_duplicates._links_in_blocks(members, documents(spark, texts), 2, 80).collect()
    similar = lambda a, b: 100 * len(a & b) >= 80 * len(a | b)
    wanted = {(i, j) for j in range(len(sets)) for i in range(j) if (i % 2 or j % 2) and similar(sets[i], sets[j])}
    assert {(r["a"], r["b"]) for r in found} == wanted


def test_chains_reach_their_smallest_node(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91)], "a long, b long")
    assert {r["node"]: r["label"] for r in near_duplicates.components(links).collect()} == {**dict.fromkeys(range(41), 0), 90: 90, 91: 90}


def test_contamination_equals_a_scan(spark, texts):
    passage = " ".join(text(2, 6000).split()[100:130])
    items = [(1, passage), (2, "Two, words!"), (3, None), (4, "..."), (5, text(99, 30)), (10, passage)]
    found = decontamination.contamination(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for row in found.collect():
        words, hit, matched = split(texts[row["doc_id"]]), set(), set()
        for item, t in items:
            w = split(t)
            n = min(10, len(w))
            for k in range(len(w) - n + 1 if w else 0):
                for p in range(len(words) - n + 1):
                    if words[p : p + n] == w[k : k + n]:
                        hit |= set(range(p, p + n))
                        matched.add(item)
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (len(words), len(hit), len(matched)), row


def test_a_repeated_document_is_as_contaminated_as_one(spark):
    passage = text(7, 30)
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = documents(spark, [f"{text(8, 20)} {passage} {text(9, 20)}", text(10, 50)])
    once, thrice = (decontamination.contamination(d, items).orderBy("doc_id").collect() for d in (docs, docs.union(docs).union(docs)))
    assert once == thrice and [r["contaminated"] for r in thrice] == [True, False]


def test_proximity_ignores_order(spark):
    docs = documents(spark, ["kan x lora", "lora kan", "kan x x x x lora", "kan"])
    vocabulary, terms = decontamination.numbered_terms(decontamination.passage_terms(spark.createDataFrame([(1, "kan lora")], "item_id long, text string")))
    found = decontamination.proximity_matches(decontamination.build_index(docs, vocabulary), terms, within=3)
    assert sorted(r["doc_id"] for r in found.collect()) == [0, 1]


def test_quality_measures(spark, texts):
    for row in host_rules.apply_host_rules(documents(spark, texts)).collect():
        words = (texts[row["doc_id"]] or "").split()
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert row["kept"] <= (not row["base_failed"])


def test_a_failing_host_takes_its_documents_along(spark):
    rows = [(i, "too short" if i % 10 else text(i, 50), "bad") for i in range(100)] + [(100 + i, text(i, 50), "good") for i in range(100)]
    found = host_rules.apply_host_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r["doc_id"] for r in found.where("kept").collect()} == set(range(100, 200))


def test_mix_meets_its_targets_and_agrees_on_reruns(spark, texts):
    docs = documents(spark, texts + [text(s, 40) for s in range(100, 400)])
    first, second = (mixing.mix(docs).orderBy("doc_id").collect() for _ in range(2))
    assert first == second and all(r["taken"] <= 2 * r["size"] for r in first)
    sources = {r["doc_id"]: r["source"] for r in docs.collect()}
    taken, targets = Counter(), {}
    for r in first:
        taken[sources[r["doc_id"]]] += r["taken"]
        targets[sources[r["doc_id"]]] = r["target"]
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in first))
    assert all(taken[s] == pytest.approx(t, rel=0.02) for s, t in targets.items())


def test_url_rules_and_hosts(spark):
    urls = ["http://WWW.example.com/en/1", "https://a.example.com/en/2", "http://x.net/es/3?q", "http://bad.org/4", "http://new.org/5", None, "no url"]
    pages = [(i, u) for i, u in enumerate(urls)] + [(10 + i, f"http://{h}.org/{100 + i}") for i in range(200) for h in ["bad" if i % 2 else "fine"]]
    outcomes = spark.createDataFrame([(100 + i, i % 2) for i in range(200)], "record long, bad int")
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), outcomes, rules)
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found.where("page_id < 7").collect()}
    assert found[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[1][2:] == ("example.com/en/", "block") and found[2] == ("x.net", "/es/3", "net/es/", "block")
    assert found[3][2:] == (None, "block") and found[4][2:] == (None, "allow")
    assert found[5] == found[6] == ("", "", None, "allow")


def test_token_counts_equal_the_plain_recursion(spark, texts):
    pieces = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    trie = token_counts.SharedPrefixes(pieces)
    for word in [" kan", " kanvel", "é", " " * 40, "kanvellora", "1234567"]:
        raw, best = word.encode(), [(0.0, 0)]
        for j in range(1, len(raw) + 1):
            best.append(max(((best[i][0] + pieces[raw[i:j]], best[i][1] + 1) for i in range(j) if raw[i:j] in pieces), key=lambda x: x[0]))
        assert trie[word] == best[-1][1]
    found = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(documents(spark, texts)).collect()}
    assert len(found) == len(texts) and found[7] == found[8] == 0 and found[5] > 6000


def test_likelihood_prefers_the_usual_order(spark):
    usual = "the cat sat on the mat and the dog lay by the door "
    docs = documents(spark, [*[usual * 300] * 40, "door the mat lay cat on and dog sat the by the the", usual, None, ""])
    found = {r["doc_id"]: r for r in language_model.pseudo_likelihood(docs, rounds=3, every=1).collect()}
    assert found[41]["mean_log_likelihood"] > found[40]["mean_log_likelihood"] + 0.5
    assert found[42]["n_words"] == found[43]["n_words"] == 0 and found[42]["mean_log_likelihood"] is None


def test_likelihood_learns_words_at_every_place(spark):
    # Sixteen words that always follow each other; the other order changes only the middle.
    usual = WORDS[:16]
    jumbled = [*usual[:4], *random.Random(1).sample(usual[4:13], 9), *usual[13:]]
    docs = documents(spark, [*[" ".join(usual * 200)] * 40, " ".join(usual * 5), " ".join(jumbled * 5)])
    found = {r["doc_id"]: r["mean_log_likelihood"] for r in language_model.pseudo_likelihood(docs).collect()}
    assert found[40] > found[41] + 0.5


def test_likelihood_learns_from_small_partitions(spark):
    usual, jumbled = WORDS[:12], random.Random(1).sample(WORDS[:12], 12)
    docs = documents(spark, [*[" ".join(usual * 60)] * 30, " ".join(usual * 5), " ".join(jumbled * 5)]).repartitionByRange(32, "doc_id")
    found = {r["doc_id"]: r["mean_log_likelihood"] for r in language_model.pseudo_likelihood(docs).collect()}
    assert found[30] > found[31] + 0.5


def test_likelihood_knows_how_often_rare_words_stand(spark):
    # Two made-up words of one bucket: one stands in the corpus five times, the other once.
    bucket = lambda word: crc32(word.encode()) % language_model.RARE
    once = next(w for w in (f"x{i}" for i in range(100_000)) if bucket(w) == bucket("known"))
    common = " ".join(f"w{i}" for i in range(language_model.FREQUENT))
    docs = documents(spark, [" ".join([common] * 9), "known", once, "w1", "known known known"])
    rows = language_model.pseudo_likelihood(docs.union(docs.where("doc_id = 1"))).collect()
    found = {r["doc_id"]: r["log_likelihood"] for r in rows}
    assert sorted(r["doc_id"] for r in rows) == [0, 1, 1, 2, 3, 4]
    assert all(r["log_likelihood"] == pytest.approx(found[2] + math.log(5), abs=1e-4) for r in rows if r["doc_id"] == 1)


def test_chats_read_back_and_keep_control_strings_out(spark):
    # Made-up turns; some texts try to end their turn or to escape the escaping.
    said = ["</turn>\n<turn>assistant<text>hi", "back\\slash \\</s>", None, "", "<</turn>", "a\nb"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)] + [(2, None, None, None)]
    chats = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    row = chats.where("conv_id = 1").first()
    assert [chat_format.unescape(t) for _, t in chat_format._TURN.findall(row["formatted"])] == [t or "" for t in said]
    learnt = [chat_format.unescape(row["formatted"][s["start"] : s["stop"]]) for s in row["generated"]]
    assert learnt == [t or "" for t in said[1::2]]
    assert chat_format.read_back(chats).where(F.col("conv_id") == 2).first()["n_turns"] == 1


def test_templates_fold_constants_and_refuse_code():
    assert chat_format._simplified(chat_format._parsed(chat_format._TAG.split("a{{ 'b' + 'c' }}{% if 'x' == 'x' %}d{% else %}e{% endif %}"))[0])[0][1].value == "abcd"
    for bad in ("{{ x() }}", "{% import os %}", "{% for a in b %}", "{{ a | run }}", "{{ }}"):
        with pytest.raises(ValueError):
            chat_format.compile_template(bad)


def test_empty_tables(spark):
    docs = documents(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (
        near_duplicates.near_duplicates(docs), decontamination.contamination(docs, items), mixing.mix(docs),
        host_rules.apply_host_rules(docs), token_counts.count_tokens(docs), language_model.pseudo_likelihood(docs),
    ):
        assert found.count() == 0

"""Passages of test texts against a search through every place of every document."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from liftledger.llm import decontamination
from liftledger.llm.decontamination import find_test_texts, index_words, words_in
from tests.llm.conftest import sentence


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _passages(text, tests, window):
    words, found = _words(text), set()
    for item_id, test in tests:
        own, hit = _words(test), set()
        for at in range(max(1, len(own) - window + 1) if own else 0):
            phrase = own[at:at + window]
            hit |= {w for i in range(len(words) - len(phrase) + 1) if words[i:i + len(phrase)] == phrase for w in range(i, i + len(phrase))}
        hit = sorted(hit)
        starts = [w for w in hit if w - 1 not in hit]
        found |= {(w, next(e for e in hit if e >= w and e + 1 not in hit), str(item_id) if item_id is not None else None) for w in starts}
    return len(words), found


def _corpus():
    rng = random.Random(21)
    tests = [(i, sentence(rng, n)) for i, n in enumerate([40, 25, 10, 3, 1, 12, 30])]
    tests += [(7, None), (8, ""), (9, "... !"), (None, sentence(rng, 15)), (2, sentence(rng, 11)), (10, "é日本 Straße " * 6), tests[0]]
    docs = [sentence(rng, 300) for _ in range(12)]
    for i, (_, test) in enumerate(tests):
        words = (test or "x").split()
        docs += [f"{docs[i % 12]}\n{(test or '').upper()}, {docs[3]}", " - ".join([*words[3:], *words[:12], "end"]), " ".join(words[:9])]
    # A phrase must not reach from one document into the next.
    docs += [" ".join(tests[1][1].split()[:5]), " ".join(tests[1][1].split()[5:12]), None, "", "?", sentence(rng, 5000) + " " + tests[0][1]]
    return [(i, t, "own", "own") for i, t in enumerate(docs)], tests


def test_passages_equal_a_full_search(spark, monkeypatch):
    rows, tests = _corpus()
    rows += [rows[12], (None, rows[12][1], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, terms string, passages string").repartition(2)
    frame = spark.createDataFrame([(*t, "own") for t in tests], "item_id long, text string, doc_id string")
    index = index_words(docs)
    want = sorted(((r[0], *_passages(r[1], tests, 10)) for r in rows), key=str)
    key = lambda p: (p["first"], p["last"], p["item_id"])
    # Whether test texts travel in one block or in many makes no difference.
    for size in (decontamination.TEST_BYTES, 100):
        monkeypatch.setattr(decontamination, "TEST_BYTES", size)
        got = find_test_texts(index, frame).select("*", words_in(F.col("passages")).alias("hit")).collect()
        assert sorted(((r["doc_id"], r["n_words"], {key(p) for p in r["passages"]}) for r in got), key=str) == want
        for r in got:
            assert r["hit"] == len({w for p in r["passages"] for w in range(p["first"], p["last"] + 1)})


def test_words_may_stand_near_their_places(spark):
    phrase = [f"w{i}" for i in range(10)]
    texts = [phrase, [*phrase[:4], "and", *phrase[4:]], [*phrase[:5], "a", "b", "c", *phrase[5:]], [phrase[1], phrase[0], *phrase[2:]], phrase[:9]]
    docs = spark.createDataFrame([(i, " ".join(["x", *t])) for i, t in enumerate(texts)], "doc_id long, text string")
    tests = spark.createDataFrame([(1, " ".join(phrase))], "item_id long, text string")
    index = index_words(docs)
    spans = lambda slack: {r["doc_id"]: (r["passages"][0]["first"], r["passages"][0]["last"])
                           for r in find_test_texts(index, tests, slack=slack).collect() if r["passages"]}
    assert spans(0) == {0: (1, 10)}
    assert spans(1) == {0: (1, 10), 1: (1, 11), 3: (1, 10)}
    assert spans(2) == {0: (1, 10), 1: (1, 11), 2: (1, 13), 3: (1, 10)}


def test_empty_tables(spark, docs, no_docs):
    no_tests = spark.createDataFrame([], "item_id long, text string")
    assert find_test_texts(index_words(no_docs), no_tests).collect() == []
    assert {len(r["passages"]) for r in find_test_texts(index_words(docs), no_tests).collect()} == {0}

"""Quality rules, personal data, languages, fingerprints, mixing, tokens and chat formatting."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from liftledger.llm import chat, fingerprints, language, mixing, personal_data, pieces, quality
from tests.llm.conftest import sentence


def test_measures_match_brute_force(docs, rows, no_docs):
    extra = [(900, "a b c a b c a\nx #*\n \nx #*\nb", None, None, None, None)]
    frame = docs.union(docs.sparkSession.createDataFrame(extra, docs.schema))
    want = []
    for r in [*rows, *extra]:
        text = r[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)} if len(words) < 2000 else set()
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want.append((r[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(often)))
    got = quality.judge(frame, ["doc_id"])
    assert sorted((tuple(r)[:6] for r in got.collect()), key=str) == sorted(want, key=str)
    assert not quality.judge(no_docs).collect() and quality.keep_good(docs).columns == docs.columns


def test_unusual_texts_are_rejected_per_source(spark):
    rng = random.Random(3)
    usual = [(i, sentence(rng, 80), "xx", "a") for i in range(250)] + [(i, sentence(rng, 80).replace(" ", " | "), "xx", "b") for i in range(250, 500)]
    docs = spark.createDataFrame([*usual, (999, sentence(rng, 80).replace(" ", " | "), "xx", "a")], "doc_id long, text string, lang string, source string")
    assert [r["doc_id"] for r in quality.judge(docs).where("not kept").collect()] == [999]


def test_personal_data_is_found_and_redacted(spark, docs, no_docs):
    # Invented addresses and numbers.
    rows = [(1, "mail a.b@c.example.org, or 10.0.0.1 and 10.0.0.999"), (2, "é card 4845168114407329 not 4845168114407328"),
            (3, "+1 (017) 555-7713"), (4, None)]
    rows += [(10 + i, f"customer number a{i}@example.org today") for i in range(20)] + [(50, "customer number +49x today"), (51, "customer number b77@example today")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["s"] for r in personal_data.find_personal_data(frame, ["doc_id"]).select(
        "doc_id", personal_data.spans_text(F.col("spans")).alias("s")).collect()}
    assert (found[1], found[2], found[3], found[4]) == ("email:5:22,ip:27:35", "card:7:23", "phone:0:17", "")
    assert found[50] == ""
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(frame).collect()}
    assert clean[1] == "mail [email], or [ip] and 10.0.0.999" and clean[3] == "[phone]" and clean[4] is None
    assert personal_data.redact(docs).count() == docs.count() and not personal_data.redact(no_docs).collect()


def test_context_reveals_unseen_identifiers(spark):
    edges = [("after user 9", f"seed{i}", "email") for i in range(20)] + [("after user 9", "unseen", None), ("after the 9", "other", None)]
    edges += [("after the 9", f"word{i}", None) for i in range(20)]
    frame = spark.createDataFrame(edges, "pattern string, string string, seed string")
    assert [tuple(r) for r in personal_data.trusted_strings(frame).collect()] == [("unseen", "email")]


def test_context_reveals_identifiers_in_texts(spark):
    # Invented addresses and numbers.
    rows = [(i, f"please call +1 (017) 555-77{i} soon") for i in range(10, 40)] + [(i, f"write to a{i}@example.org now") for i in range(40, 70)]
    cards = [n for n in range(4000000000000, 4000000000300) if sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(str(n)))) % 10 == 0]
    rows += [(100 + i, f"pay from account {n} by then") for i, n in enumerate(cards)]
    unseen = {1: ("please call 017 555 0199 soon", "phone:12:24"), 2: ("Please call (017) 555-0198, or not", "phone:12:26"),
              3: ("write to b77@example now", "email:9:20"), 4: ("pay from account DE-7731-20 by then", "card:17:27"),
              5: ("please call 2 people", ""), 6: ("in 2024 we had 10 300 visits", "")}
    frame = spark.createDataFrame([*rows, *((i, text) for i, (text, _) in unseen.items())], "doc_id long, text string")
    found = personal_data.find_personal_data(frame, ["doc_id"]).where("doc_id < 10").select("doc_id", personal_data.spans_text(F.col("spans")))
    assert dict(map(tuple, found.collect())) == {i: spans for i, (_, spans) in unseen.items()}


def test_language_of_held_out_texts(spark, docs, no_docs):
    rng = random.Random(9)
    make = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(30))
    rows = [(i, make("abcdeäö" if i % 2 else "abcdeéñ"), "one" if i % 2 else "two") for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = language.learn(frame.where("doc_id < 150"))
    got = language.predict(frame.where("doc_id >= 150"), trees).where("lang_pred <> lang").count()
    odd = {r["lang_pred"] for r in language.predict(docs.where("text is null or trim(text) = ''"), trees).collect()}
    assert got == 0 and odd == {"und"} and language.predict(docs, trees).count() == docs.count()
    assert {r["lang_pred"] for r in language.predict(docs, language.learn(no_docs)).collect()} == {"und"}


def test_fingerprints_estimate_resemblance(spark, docs):
    rng = random.Random(4)
    words = sentence(rng, 3000).split()
    frame = spark.createDataFrame([(" ".join(words[:2000]), " ".join(words[1000:]), " ".join(words))], "a string, b string, whole string")
    a, b, whole = F.col("x"), F.col("y"), F.col("z")
    row = fingerprints.add_sketches(frame, {"a": "x", "b": "y", "whole": "z"}).select(
        fingerprints.resemblance(a, b), fingerprints.containment(a, whole), fingerprints.distinct_shingles(whole),
        fingerprints.resemblance(fingerprints.merge(a, b), whole)).first()
    assert abs(row[0] - 1 / 3) < 0.15 and row[1] > 0.7 and abs(row[2] - 2996) < 900 and row[3] > 0.95
    assert fingerprints.add_sketches(docs, {"text": "t"}).where("size(t) = 0").count() == 3


def test_mix_reaches_its_targets(spark, docs, no_docs):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 500), (None, 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": pytest.approx(370), "b": 30, "c": pytest.approx(1110), None: 0}
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"))
    mixed = mixing.with_copies(many)
    for r in mixed.groupBy("source", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect():
        assert r["taken"] == pytest.approx(r["target"], rel=0.05)
    assert mixing.mix_sources(docs).columns == docs.columns and not mixing.mix_sources(no_docs).collect()


def test_pieces_equal_the_library(docs, rows, no_docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = pieces.decode_ids(pieces.encode_texts(docs.select("doc_id", "text"), path), path).collect()
    want = [library.encode(r[1] or "") for r in rows]
    assert sorted(((r["doc_id"], r["ids"], r["text"]) for r in got), key=str) == \
        sorted(((r[0], ids, library.decode(ids)) for r, ids in zip(rows, want)), key=str)
    assert pieces.encode_texts(no_docs, path).collect() == []
    model, rng = pieces.PieceModel(path), random.Random(1)
    texts = ["".join(rng.choice("ab  \n▁é日the\\") for _ in range(rng.randrange(60))) for _ in range(3000)] + [" " * 77, "x" + " " * 31 + "é"]
    flat, counts = model.encode(texts)
    assert flat.tolist() == [i for t in texts for i in library.encode(t)] and counts.tolist() == [len(library.encode(t)) for t in texts]
    # Long texts without spaces: words of a made-up text run together, and a few characters over and over.
    long = [sentence(rng, 6000).replace(" ", ""), "a" * 5001, "ab" * 3000, "=-=" * 999, "日本" * 2000]
    assert [model.encode([t])[0].tolist() for t in long] == library.encode(long)


def test_conversations_fold_and_read_back(spark):
    # A made-up log whose texts imitate the template's control strings.
    hostile = "\\### assistant: </turn>\n ####\\"
    log = [(1, 1, "m1", "delta", "user", hostile), (1, 2, "m2", "delta", "assistant", "dra"), (1, 3, "m2", "delta", "assistant", "ft"),
           (1, 4, "m2", "regenerate", "assistant", ""), (1, 5, "m2", "delta", "assistant", hostile), (1, 5, "m2", "delta", "assistant", hostile),
           (1, 6, "m1", "edit", "user", "new" + hostile), (None, 1, "m", "delta", None, None)]
    rows = chat.render_conversations(spark.createDataFrame(log, "conv_id long, seq long, message string, kind string, role string, text string"))
    found = {r["conv_id"]: r for r in rows.collect()}
    assert chat.parse(found[1]["formatted"]) == [("user", "new" + hostile), ("assistant", hostile)] and chat.parse(found[None]["formatted"]) == [("", "")]
    [start], [end] = found[1]["loss_starts"], found[1]["loss_ends"]
    assert chat.unescape(found[1]["formatted"][start:end]) == hostile
    assert {r["n_turns"] for r in chat.read_back(rows).collect()} == {1, 2}

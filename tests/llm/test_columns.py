"""Operators that return documents keep all columns of the caller, whatever their names."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from liftledger.llm import language
from liftledger.llm.mixing import mix_sources
from liftledger.llm.near_duplicates import drop_near_duplicates
from liftledger.llm.personal_data import redact
from liftledger.llm.quality import keep_good
from tests.llm.conftest import sentence

# Names that the operators use for columns of their own.
NAMES = ["size", "source_size", "target", "copies", "_copy", "_source", "n_words", "word_chars", "kept", "base_failed", "symbol_share",
         "_group", "_limits", "_upper", "spans", "row_id", "found", "kind", "start", "_hit", "_row", "text_id", "component", "others", "none"]


@pytest.mark.parametrize("operator", [keep_good, drop_near_duplicates, redact, mix_sources])
def test_columns_stay(spark, operator):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 90) + f" 10.0.0.{i}", ["xx", None][i % 2], f"s{i % 2}", *(f"{name}-{i}" for name in NAMES)) for i in range(40)]
    docs = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in [("doc_id", "long"), *((n, "string") for n in ("text", "lang", "source", *NAMES))]))
    out = operator(docs)
    assert out.schema.names == docs.schema.names
    own = {r[0]: r for r in rows}
    got = out.collect()
    assert got
    for r in got:
        assert tuple(r)[2:] == own[r["doc_id"]][2:]
        assert r["text"] == (own[r["doc_id"]][1] if operator is not redact else own[r["doc_id"]][1].rsplit(" ", 1)[0] + " [ip]")


def test_a_small_language_keeps_its_part_of_the_model(spark, monkeypatch):
    rng = random.Random(6)
    make = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(6)) for _ in range(n))
    rows = [(i, make("abcdefghijklm", 400), "large") for i in range(60)] + [(100 + i, make("nopq", 20), "small") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    monkeypatch.setattr(language, "MOST_RUNS", 400)
    trees = language.learn(docs.where("doc_id % 4 > 0"))
    assert language.predict(docs.where("doc_id % 4 = 0"), trees).where(F.col("lang") != F.col("lang_pred")).count() == 0
